-- The physics and context features of each flight case.
SELECT case_id, set_tag,
       distance / nullif(crs_elapsed_time + 1, 0) AS speed_proxy,
       CASE WHEN distance > -1 THEN ln(1 + distance) END AS log_distance,
       CASE WHEN crs_dep_time_sin >= 0 THEN if(crs_dep_time_cos >= 0, 0, 1)
            ELSE if(crs_dep_time_cos < 0, 2, 3) END AS time_bin,
       (flight_month_cos > 0.5)::INTEGER AS is_winter,
       hub_airline_enc * dest_enc AS hub_x_dest
FROM flight_features
