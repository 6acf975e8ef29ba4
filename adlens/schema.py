"""The typed ad log: 85 columns in log order.

The raw log is positional, so the order below is the field order of a raw
line. Prices are doubles in thousandths of a yuan; codes and flags are ints;
everything else, including dates and coordinates, stays text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the ad log, in raw-line field order (zero-based position = index).
LOG_COLUMNS = [
    "sessionid", "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid",
    "sdkversion", "adplatformkey", "putinmodeltype", "requestmode", "adprice",
    "adppprice", "requestdate", "ip", "appid", "appname",
    "uuid", "device", "client", "osversion", "density",
    "pw", "ph", "long", "lat", "provincename",
    "cityname", "ispid", "ispname", "networkmannerid", "networkmannername",
    "iseffective", "isbilling", "adspacetype", "adspacetypename", "devicetype",
    "processnode", "apptype", "district", "paymode", "isbid",
    "bidprice", "winprice", "iswin", "cur", "rate",
    "cnywinprice", "imei", "mac", "idfa", "openudid",
    "androidid", "rtbprovince", "rtbcity", "rtbdistrict", "rtbstreet",
    "storeurl", "realip", "isqualityapp", "bidfloor", "aw",
    "ah", "imeimd5", "macmd5", "idfamd5", "openudidmd5",
    "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
    "androididsha1", "uuidunknow", "userid", "iptype", "initbidprice",
    "adpayment", "agentrate", "lomarkrate", "adxrate", "title",
    "keywords", "tagid", "callbackdate", "channelid", "mediatype",
]

# Integer columns of the ad log.
INT_COLUMNS = frozenset([
    "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid", "putinmodeltype",
    "requestmode", "client", "pw", "ph", "ispid", "networkmannerid", "iseffective",
    "isbilling", "adspacetype", "devicetype", "processnode", "apptype", "paymode", "isbid",
    "iswin", "isqualityapp", "aw", "ah", "iptype", "mediatype",
])

# Double columns of the ad log.
DOUBLE_COLUMNS = frozenset([
    "adprice", "adppprice", "bidprice", "winprice", "rate", "cnywinprice", "bidfloor",
    "initbidprice", "adpayment", "agentrate", "lomarkrate", "adxrate",
])

LOG_FIELD_COUNT = len(LOG_COLUMNS)


def column_type(name: str) -> T.DataType:
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


LOG_SCHEMA = T.StructType([T.StructField(c, column_type(c), True) for c in LOG_COLUMNS])
