WITH
-- @include unified
SELECT obs_id, congestion_level, congestion_flag, status, risk_score, delay_minutes, travel_minutes, eta_minutes
FROM unified
