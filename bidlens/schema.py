"""The typed ad log: 85 columns in a fixed order.

The raw log is comma separated with no header; field ``n`` of a line is the
``n``-th entry below.  Types are limited to string, 32-bit int and double.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 ad-log fields in raw-line order, with their stored types.
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"),
    ("uuid", "string"), ("device", "string"), ("client", "int"),
    ("osversion", "string"), ("density", "string"), ("pw", "int"),
    ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"),
    ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"),
    ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"),
    ("idfamd5", "string"), ("openudidmd5", "string"), ("androididmd5", "string"),
    ("imeisha1", "string"), ("macsha1", "string"), ("idfasha1", "string"),
    ("openudidsha1", "string"), ("androididsha1", "string"), ("uuidunknow", "string"),
    ("userid", "string"), ("iptype", "int"), ("initbidprice", "double"),
    ("adpayment", "double"), ("agentrate", "double"), ("lomarkrate", "double"),
    ("adxrate", "double"), ("title", "string"), ("keywords", "string"),
    ("tagid", "string"), ("callbackdate", "string"), ("channelid", "string"),
    ("mediatype", "int"),
]

AD_LOG_COLUMNS: list[str] = [name for name, _ in AD_LOG_FIELDS]
AD_LOG_WIDTH = len(AD_LOG_FIELDS)

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for name, kind in AD_LOG_FIELDS]
)

# Device-id columns in key priority order, each with the prefix of its key:
# raw ids first, then MD5 digests, then SHA-1 digests; within each form the
# order is imei, mac, openudid, androidid, idfa.
DEVICE_ID_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]
DEVICE_ID_COLUMNS: list[str] = [c for c, _ in DEVICE_ID_PREFIXES]

# Separator between a key's prefix and the id value, as in "IM: 8612...".
KEY_SEPARATOR = ": "
