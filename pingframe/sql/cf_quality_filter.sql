SELECT date, measurementUUID AS uuid FROM cf_pass
