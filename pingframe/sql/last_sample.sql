SELECT date, a.UUID AS uuid, dl_rtt AS download_rtt_us, dl_var AS download_rttvar_us,
  ul_rtt AS upload_rtt_us, ul_var AS upload_rttvar_us
FROM ndt_last
