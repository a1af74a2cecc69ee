WITH
-- @include observations
, -- @include routes
SELECT request_id, route_type, via_road, floor(total * 100 + 0.5) / 100 AS total_minutes, fd AS from_district,
       td AS to_district, floor(direct_km * 100 + 0.5) / 100 AS direct_km
FROM final WHERE rank = 1
