-- The serving table with UTC times and 64-bit prices.
SELECT sensor_id, make_timestamp(epoch_us(ts)) AS ts, price::DOUBLE AS price FROM served_ticks
