SELECT date, a.UUID AS uuid, a.TestTime AS test_time, a.MeanThroughputMbps AS mean_throughput_mbps,
  a.LossRate AS loss_rate, client.Geo.City AS client_city, client.Geo.Region AS client_region,
  client.Geo.CountryCode AS client_country_code, client.Network.ASNumber AS asn,
  server.Geo.City AS server_city, server.Geo.CountryCode AS server_country_code,
  CAST(len(raw.Download.ServerMeasurements) AS INTEGER) AS download_samples,
  CAST(len(raw.Upload.ServerMeasurements) AS INTEGER) AS upload_samples
FROM ndt_raw
