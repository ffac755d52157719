-- Both staged deliveries, numbered.
SELECT *, 1 AS delivery FROM ${staged_feed(billing_feed)}
UNION ALL
SELECT *, 2 FROM ${staged_feed(billing_feed_delta)}
