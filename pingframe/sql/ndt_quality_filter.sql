SELECT date, a.UUID AS uuid FROM ndt_pass
