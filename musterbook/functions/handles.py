"""Normalize social media handles."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.by_name import takes_column_name
from musterbook.functions.text import strip


@takes_column_name
def plain_handle(profile: Column, host: str) -> Column:
    """Extract the lowercase handle from an ``@name``, a URL on ``host`` or the first entry of a list."""
    prefix_pattern = (
        rf"^@?(?:(?:https?://)?(?:www\.)?{re.escape(host.lower())}/)?(?:www\.)?"
    )
    without_query = F.substring_index(F.lower(profile), "?", 1)
    handles = F.regexp_replace(without_query, rf"/\z|{prefix_pattern}", "")
    return strip(F.substring_index(handles, ",", 1))
