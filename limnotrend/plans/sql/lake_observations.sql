WITH samples AS (FROM ${lake_samples}) SELECT * EXCLUDE water_body_id FROM ${visit_observations}
