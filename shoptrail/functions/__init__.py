"""Column expressions shared by the batch and streaming jobs.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from Spark's own functions, so they run inside whole-stage codegen.
"""

from shoptrail.functions.address import (
    ip_to_number,
    network_address,
    network_end,
    network_prefix,
    network_start,
    number_to_ip,
    valid_ipv4,
)
from shoptrail.functions.lines import (
    event_day,
    line_field,
    line_fields,
    parse_price,
    price_text,
    valid_price_text,
)
from shoptrail.functions.times import (
    offset_minutes,
    valid_written_time,
    written_hour,
    written_instant,
)

__all__ = [
    "event_day",
    "ip_to_number",
    "line_field",
    "line_fields",
    "network_address",
    "network_end",
    "network_prefix",
    "network_start",
    "number_to_ip",
    "offset_minutes",
    "parse_price",
    "price_text",
    "valid_ipv4",
    "valid_price_text",
    "valid_written_time",
    "written_hour",
    "written_instant",
]
