"""Small response logs built by the tests.

Perth's pass and forecast are golden values; all others are made up for the tests.
"""

import datetime as dt
import json

RESPONSE_DDL = ("response_id bigint, message_id string, city string, region string, country string, "
                "country_code string, latitude string, longitude string, run_date date, fetched_at timestamp, "
                "status int, attempt int, body string")

PERTH = ("Perth", "Western Australia", "Australia", "AUS", "-31.9522", "115.8589")

GOLDEN_PASS = {
    "startAz": 209.97, "startAzCompass": "SSW", "startEl": 0.16, "startUTC": 1672055865,
    "maxAz": 138.86, "maxAzCompass": "SE", "maxEl": 25.8, "maxUTC": 1672056175,
    "endAz": 65.85, "endAzCompass": "ENE", "endEl": 10.27, "endUTC": 1672056480,
    "mag": 0.4, "duration": 140, "startVisibility": 1672055865,
}
GOLDEN_INFO = {"satid": 25544, "satname": "SPACE STATION", "transactionscount": 9, "passescount": 1}

GOLDEN_HOUR = {
    "dt": 1672588800, "temp": 19.55, "feels_like": 19.31, "pressure": 1010, "humidity": 67, "dew_point": 13.26,
    "uvi": 0, "clouds": 0, "visibility": 10000, "wind_speed": 5.12, "wind_deg": 145, "wind_gust": 11.02,
    "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01n"}], "pop": 0,
}


def pass_body(passes=None, info=GOLDEN_INFO, with_passes_key=True):
    body = {}
    if info is not None:
        body["info"] = info
    if with_passes_key:
        body["passes"] = passes if passes is not None else [GOLDEN_PASS]
    return json.dumps(body)


def weather_body(hours=None, lat=-31.9522, lon=115.8589, tz="Australia/Perth"):
    return json.dumps({"lat": lat, "lon": lon, "timezone": tz, "timezone_offset": 28800,
                       "hourly": hours if hours is not None else [GOLDEN_HOUR]})


def response(rid, body, run_date=dt.date(2022, 12, 26), fetched=None, status=200, place=PERTH, message=None):
    fetched = fetched or dt.datetime(run_date.year, run_date.month, run_date.day, 16, 0, 0)
    return (rid, message or f"m{rid}", place[0], place[1], place[2], place[3], place[4], place[5],
            run_date, fetched, status, 1, body)


def frame(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_DDL)
