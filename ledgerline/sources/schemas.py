"""Declared schemas of the raw shop tables.

Every field is nullable: keys are checked after loading, never enforced on
read, so the checks in :mod:`ledgerline.operators.quality` can see broken rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(("id", _LONG), ("first_name", _STR), ("last_name", _STR))

ORDERS = _struct(
    ("id", _LONG), ("user_id", _LONG), ("order_date", _DATE), ("status", _STR),
    ("_etl_loaded_at", _TS),
)

PAYMENTS = _struct(
    ("id", _LONG), ("orderid", _LONG), ("paymentmethod", _STR), ("status", _STR),
    ("amount", _LONG), ("created", _DATE), ("_batched_at", _TS),
)

ORDER_HISTORY = _struct(
    ("id", _LONG), ("user_id", _LONG), ("order_date", _DATE), ("status", _STR),
    ("_etl_loaded_at", _TS), ("valid_from", _TS), ("valid_to", _TS),
)

EVENTS = _struct(
    ("id", _LONG), ("customer_id", _LONG), ("event_type", _STR), ("occurred_at", _TS),
    ("_loaded_at", _TS), ("properties", _STR),
)

EMPLOYEES = _struct(("employee_id", _LONG), ("email", _STR), ("customer_id", _LONG))

# Table name in the source folder -> declared schema.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "payments": PAYMENTS,
    "payment_updates": PAYMENTS,
    "order_history": ORDER_HISTORY,
    "shop_events": EVENTS,
    "employees": EMPLOYEES,
}
