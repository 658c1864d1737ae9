"""Column expressions: parsing, text standardisation, calendar parts."""

from lakesmith.functions.parse import (
    decimal_text_to_double,
    integer_text,
    parse_date,
    parse_text_stamp,
    strip_ws,
    to_double,
    to_int_truncated,
)
from lakesmith.functions.text import (
    file_extension,
    fill_when,
    flag_equals,
    fold_case,
    map_values,
    resolve_codes,
    title_case,
    yn_to_bool,
)
