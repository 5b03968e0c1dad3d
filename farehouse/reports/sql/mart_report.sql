-- The revenue mart in month order.
-- needs: monthly_revenue
select * from monthly_revenue order by source_month
