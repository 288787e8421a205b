WITH placed AS (
    SELECT * FROM messages JOIN typed_placements USING (sensor_id, unit) WHERE isfinite(value)
)
SELECT location, w.msg_partition AS warm_partition, w.msg_offset AS warm_offset,
       w.value AS temperature, h.msg_partition AS humidity_partition,
       h.msg_offset AS humidity_offset, h.value AS humidity
FROM placed AS w JOIN placed AS h USING (location)
WHERE w.unit = '°C' AND w.value > 10 AND h.unit = '%RH'
  AND abs(epoch_us(w.msg_time) - epoch_us(h.msg_time)) <= 600000000
