"""The page-parsing UDFs: search-result cards, detail-page candidates, and a detail page's text alone.

They are marked non-deterministic, so Catalyst evaluates each page once even when later filters read
several fields of the result. Pages are large, so they go to the Python workers in small row batches
instead of Arrow's, which hold thousands of rows: a worker's memory doesn't grow with the table. The
helper module is shipped to the workers by value, so they need no installed copy of this package.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import schemas
from hirescope.functions import html as html_helpers

cloudpickle.register_pickle_by_value(html_helpers)

DETAIL_PARSE = T.StructType([
    *[f for f in schemas.PARSED_DETAIL.fields if f.name != "skill_anchors"],
    T.StructField("skill_anchor_groups", T.ArrayType(T.ArrayType(T.StringType())), True),
])

PAGE_TEXT = T.StructType([T.StructField("title", T.StringType()), T.StructField("body_text", T.StringType())])

parse_cards = F.udf(html_helpers.listing_cards, T.ArrayType(schemas.CARD), useArrow=False).asNondeterministic()
parse_detail = F.udf(html_helpers.detail_candidates, DETAIL_PARSE, useArrow=False).asNondeterministic()
parse_page_text = F.udf(html_helpers.heading_and_text, PAGE_TEXT, useArrow=False).asNondeterministic()
