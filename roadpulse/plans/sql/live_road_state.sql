WITH
-- @include live
SELECT location_key, road_id, request_id, event_time, avg_speed, status, risk_score FROM live_state
WHERE event_time >= TIMESTAMP '2024-05-01 00:00:00' - INTERVAL 120 SECOND
