-- All (order event, payment) pairs of an order in the same 10 s window.
SELECT o.order_id, make_timestamp(epoch_ms(o.ts) // 10000 * 10000 * 1000) AS window_start,
       o.event_type AS order_event_type, o.ts AS order_ts, p.event_type AS provider, p.ts AS pay_ts
FROM order_events o JOIN pay_events p
  ON o.order_id = p.order_id AND epoch_ms(o.ts) // 10000 = epoch_ms(p.ts) // 10000
