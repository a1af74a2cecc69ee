WITH
-- @include events
SELECT kafka_partition, kafka_offset, valid, road_id, speed, vehicle_count, lat, lng, event_time FROM events
