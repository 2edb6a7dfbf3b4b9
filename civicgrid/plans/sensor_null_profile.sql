-- Missing values per raw sensor column (NaN counts as missing).
WITH counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE serial IS NULL) AS "serial",
           count(*) FILTER (WHERE model IS NULL) AS "model",
           count(*) FILTER (WHERE record_no IS NULL) AS "record_no",
           count(*) FILTER (WHERE ts_text IS NULL) AS "ts_text",
           count(*) FILTER (WHERE collected_at IS NULL) AS "collected_at",
           count(*) FILTER (WHERE zone_type IS NULL) AS "zone_type",
           count(*) FILTER (WHERE district IS NULL) AS "district",
           count(*) FILTER (WHERE unit IS NULL) AS "unit",
           count(*) FILTER (WHERE temp_mean IS NULL OR isnan(temp_mean)) AS "temp_mean",
           count(*) FILTER (WHERE temp_max IS NULL OR isnan(temp_max)) AS "temp_max",
           count(*) FILTER (WHERE temp_min IS NULL OR isnan(temp_min)) AS "temp_min",
           count(*) FILTER (WHERE humidity_mean IS NULL OR isnan(humidity_mean)) AS "humidity_mean",
           count(*) FILTER (WHERE humidity_max IS NULL OR isnan(humidity_max)) AS "humidity_max",
           count(*) FILTER (WHERE humidity_min IS NULL OR isnan(humidity_min)) AS "humidity_min",
           count(*) FILTER (WHERE lux_mean IS NULL OR isnan(lux_mean)) AS "lux_mean",
           count(*) FILTER (WHERE lux_max IS NULL OR isnan(lux_max)) AS "lux_max",
           count(*) FILTER (WHERE lux_min IS NULL OR isnan(lux_min)) AS "lux_min",
           count(*) FILTER (WHERE uv_mean IS NULL OR isnan(uv_mean)) AS "uv_mean",
           count(*) FILTER (WHERE uv_max IS NULL OR isnan(uv_max)) AS "uv_max",
           count(*) FILTER (WHERE uv_min IS NULL OR isnan(uv_min)) AS "uv_min",
           count(*) FILTER (WHERE noise_mean IS NULL OR isnan(noise_mean)) AS "noise_mean",
           count(*) FILTER (WHERE noise_max IS NULL OR isnan(noise_max)) AS "noise_max",
           count(*) FILTER (WHERE noise_min IS NULL OR isnan(noise_min)) AS "noise_min",
           count(*) FILTER (WHERE vibration_x IS NULL OR isnan(vibration_x)) AS "vibration_x",
           count(*) FILTER (WHERE vibration_y IS NULL OR isnan(vibration_y)) AS "vibration_y",
           count(*) FILTER (WHERE vibration_z IS NULL OR isnan(vibration_z)) AS "vibration_z"
    FROM sensor_log
), long AS (
    UNPIVOT counts ON "serial", "model", "record_no", "ts_text", "collected_at", "zone_type", "district", "unit", "temp_mean", "temp_max", "temp_min", "humidity_mean", "humidity_max", "humidity_min", "lux_mean", "lux_max", "lux_min", "uv_mean", "uv_max", "uv_min", "noise_mean", "noise_max", "noise_min", "vibration_x", "vibration_y", "vibration_z" INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count, null_count / total AS null_ratio, round_even(100 * null_count / total, 2) AS null_pct FROM long
