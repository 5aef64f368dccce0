SELECT * FROM ndt_stage
