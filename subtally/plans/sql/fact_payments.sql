-- Every payment with its amount net of refunds.
SELECT *, if(refund_flag, -amount, amount) AS net_amount FROM payments
