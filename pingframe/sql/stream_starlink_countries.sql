SELECT DISTINCT country_code FROM (
  SELECT client.Geo.CountryCode AS country_code FROM ndt_raw WHERE client.Network.ASNumber = 14593
  UNION ALL SELECT clientCountry FROM cf_raw WHERE clientASN = 14593)
WHERE country_code IS NOT NULL
