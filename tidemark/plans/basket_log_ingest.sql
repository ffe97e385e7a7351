-- The order log with exact repeated lines collapsed.
SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log
