SELECT date, measurementUUID AS uuid, m_dbps AS download_bps_median, m_ubps AS upload_bps_median,
  m_dlat AS download_latency_median, m_ulat AS upload_latency_median
FROM cf_medians
