SELECT * FROM cf_stage
