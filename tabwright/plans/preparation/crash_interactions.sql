-- The six interaction features of each crash case.
SELECT case_id, set_tag,
       prim_contributory_cause_enc * num_units AS risk_x_units,
       first_crash_type_pedestrian * intersection_related_i AS ped_intersection,
       first_crash_type_pedalcyclist * intersection_related_i AS cycle_intersection,
       prim_contributory_cause_enc * intersection_related_i AS risk_intersection,
       roadway_surface_cond_wet * lighting_condition_dark AS wet_dark,
       first_crash_type_rear * num_units AS rear_end_multi
FROM crash_features
