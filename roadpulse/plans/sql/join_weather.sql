WITH
-- @include unified
SELECT obs_id, weather_time, w_temp AS temp_c, w_humidity AS humidity, w_conditions AS conditions FROM joined
