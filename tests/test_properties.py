"""Properties of the clean table and marts on generated dirty order lines."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermart.operators import marts as M
from ordermart.operators.merge import upsert
from ordermart.plans.silver import CLEAN_KEYS, clean_table
from rows import RAW_SCHEMA, files_frame

DATES = ["1/5/2021 0:00", "12/31/2021 23:59", "2021-03-04", "2/30/2021 0:00", " 1/5/2021 0:00",
         "N/A", "", None]
STATUSES = ["Shipped", "shipped", " Shipped", "On Hold", "Backorder", "ſhipped", None]

line = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)),                      # order number
    st.one_of(st.none(), st.integers(-2, 9)),                     # units
    st.one_of(st.none(), st.sampled_from([0.0, 0.335, 1.005, 10.5, 99.99])),
    st.one_of(st.none(), st.integers(1, 3)),                      # line number
    st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 3.0, 21.0])),
    st.sampled_from(DATES), st.sampled_from(STATUSES),
    st.integers(1, 3),                                            # landing file
)


def frames(spark, lines):
    rows = [(o, q, p, ln, s, d, stt, None, None, None, None, f) for o, q, p, ln, s, d, stt, f in lines]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    files = files_frame(spark, [(f, dt.datetime(2024, 1, f)) for f in (1, 2, 3)])
    return raw, files


def as_rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=30))
def test_clean_table_properties(spark, lines):
    raw, files = frames(spark, lines)
    clean = clean_table(raw, files)
    keys = [(r.numero_pedido, r.numero_linha_pedido) for r in clean.collect()]
    assert len(keys) == len(set(keys))
    assert as_rows(clean) == as_rows(clean_table(raw.repartition(5), files))
    again = upsert(clean, clean, list(CLEAN_KEYS))
    assert as_rows(upsert(again, clean, list(CLEAN_KEYS))) == as_rows(clean)
    units = [sum(r.quantidade_total or 0 for r in mart(clean).collect())
             for mart in (M.sales_by_year, M.sales_by_status, M.top_months_by_orders)]
    assert len(set(units)) == 1


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=30), st.integers(1, 3))
def test_incremental_merge_equals_rebuild(spark, lines, split):
    raw, files = frames(spark, lines)
    older = raw.filter(raw.file_id < split)
    newer = raw.filter(raw.file_id >= split)
    merged = upsert(clean_table(older, files), clean_table(newer, files), list(CLEAN_KEYS))
    assert as_rows(merged) == as_rows(clean_table(raw, files))


FIELD = st.text(alphabet=st.sampled_from(list('ab1 ,"-.')), min_size=0, max_size=6)
