-- Each month's revenue change as days x trips per day x price.
-- needs: monthly_totals
select
    this.source_month,
    this.revenue / prior.revenue as revenue_ratio,
    this.days / prior.days as days_ratio,
    this.rate / prior.rate as volume_ratio,
    (this.revenue / this.trips) / (prior.revenue / prior.trips) as price_ratio,
    (this.fares / this.trips) / (prior.fares / prior.trips) as fare_ratio
from monthly_totals as this
join monthly_totals as prior on prior.first_day = this.first_day - interval 1 month
