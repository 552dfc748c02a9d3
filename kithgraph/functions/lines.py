"""Line formats for the text reports and the friend-list file."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit

# Downstream consumers parse these lines, so spaces and tabs are significant.
PAIR_LINE = "(%s,%s)   %s"
TWO_USERS_LINE = "%s, %s\t(%s)"
DETAILS_LINE = "%s %s\t[%s]"
DETAILS_ENTRY = "%s:%s"
DETAILS_SEPARATOR = ", "
TOP_USER_LINE = "(%s,(%s,%s,%s),%s.0)"
FRIEND_LIST_LINE = "%s\t%s"


def format_template(template: str, *columns: str) -> Column:
    """Replace each `%s` in the template with a column value, rendering nulls as empty strings."""
    prefix, *literals = template.split("%s")
    parts = [lit(prefix)]
    for column, literal in zip(columns, literals, strict=True):
        parts += [col(column).cast("string"), lit(literal)]
    return concat_ws("", *parts)
