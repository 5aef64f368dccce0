"""Small hand-built rows of the two feeds for operator tests.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pingframe.schemas import CF_RAW, NDT_RAW

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def samples(pairs):
    if pairs is None:
        return None
    return {"ServerMeasurements": [None if p is None else {"TCPInfo": {"RTT": p[0], "RTTVar": p[1]}}
                                   for p in pairs]}


def ndt_row(uuid="u1", date="2024-01-15", time="2024-01-15 10:00:00", throughput=50.0,
            loss=0.001, city="Delft", region="ZH", country="NL", asn=100,
            server_city="Amsterdam", server_country="NL", download=((9000, 100),),
            upload=None):
    return {
        "date": dt.date.fromisoformat(date),
        "a": {"UUID": uuid, "TestTime": ts(time), "MeanThroughputMbps": throughput,
              "LossRate": loss},
        "client": {"Geo": {"City": city, "Region": region, "CountryCode": country},
                   "Network": {"ASNumber": asn}},
        "server": {"Geo": {"City": server_city, "CountryCode": server_country}},
        "raw": {"Download": samples(download), "Upload": samples(upload)},
    }


def cf_row(uuid="c1", date="2024-01-15", time="2024-01-15 10:00:00", city="Delft",
           region="ZH", country="NL", asn=100, pop="AMS", loss=0.001,
           down_bps=(2e7, 3e7), up_bps=(1e7,), down_lat=(10.0, 20.0), up_lat=(30.0,),
           down_jitter=1.5, up_jitter=2.5):
    def arr(x):
        return None if x is None else list(x)
    return {
        "date": dt.date.fromisoformat(date), "measurementUUID": uuid,
        "measurementTime": ts(time), "clientCity": city, "clientRegion": region,
        "clientCountry": country, "clientASN": asn, "serverPoP": pop,
        "packetLoss": {"lossRatio": loss},
        "download": {"bps": arr(down_bps)}, "upload": {"bps": arr(up_bps)},
        "loadedLatencyMs": {"download": arr(down_lat), "upload": arr(up_lat)},
        "loadedJitterMs": {"download": down_jitter, "upload": up_jitter},
    }


def ndt_frame(spark, rows):
    return spark.createDataFrame(rows, NDT_RAW)


def cf_frame(spark, rows):
    return spark.createDataFrame(rows, CF_RAW)
