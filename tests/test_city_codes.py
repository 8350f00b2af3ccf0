"""City codes carried over from an earlier run."""

import os
from shiftcast.plans import jobs
from tests.conftest import data_root

SAVED = "city_name string, city_id long"


def _codes(df):
    return {r.city_name: (r.city_id, r.status) for r in df.collect()}


def test_no_two_cities_of_the_tables_share_a_code(spark):
    for scale in ("sf0.001", "odd"):
        codes = jobs.extend_saved_city_codes(spark, os.path.join(data_root(), scale)).collect()
        assert codes and len({r.city_id for r in codes}) == len({r.city_name for r in codes}) == len(codes)
