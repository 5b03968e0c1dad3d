-- Each month against the month before and against last year.
-- needs: monthly_totals
select
    this.source_month, this.rate as trips_per_day,
    this.rate / back_12.rate as year_ratio,
    this.rate / back_1.rate as month_ratio,
    back_12.rate / back_13.rate as prior_year_month_ratio
from monthly_totals as this
left join monthly_totals as back_1 on back_1.first_day = this.first_day - interval 1 month
left join monthly_totals as back_12 on back_12.first_day = this.first_day - interval 12 month
left join monthly_totals as back_13 on back_13.first_day = this.first_day - interval 13 month
