SELECT date, measurementUUID AS uuid, measurementTime AS test_time, clientCity AS client_city,
  clientRegion AS client_region, clientCountry AS client_country_code, clientASN AS asn,
  serverPoP AS server_airport_code, packetLoss.lossRatio AS loss_ratio,
  CAST(len(download.bps) AS INTEGER) AS download_bps_count,
  CAST(len(upload.bps) AS INTEGER) AS upload_bps_count
FROM cf_raw
