SELECT claim, place, sales - refunds AS balance FROM refund_days WHERE place = 1
UNION ALL
SELECT this.claim, this.place, greatest(earlier.balance, 0) + this.sales - this.refunds
FROM refund_balances AS earlier
JOIN refund_days AS this ON this.claim = earlier.claim AND this.place = earlier.place + 1
