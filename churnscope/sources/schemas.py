"""Declared schemas of the input tables and of the flat customer snapshot.

The relational tables keep the widths of the original relational schema;
they are recorded in ``DECLARED_TYPES`` so that type checks can report
values that would not fit it.
"""

from pyspark.sql import types as T

PLANS = T.StructType([
    T.StructField("plan_id", T.IntegerType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("monthly_price", T.DecimalType(10, 2)),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("plan_id", T.IntegerType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("churn_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("ltv", T.DecimalType(12, 2)),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("plan_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("mrr", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()),
])

SUPPORT_TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("resolved_at", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("severity", T.StringType()),
])

USAGE_METRICS = T.StructType([
    T.StructField("metric_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("login_count", T.IntegerType()),
    T.StructField("feature_usage", T.IntegerType()),
    T.StructField("session_mins", T.DecimalType(10, 2)),
])

CUSTOMER_DOCS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("churned", T.BooleanType()),
    T.StructField("ltv", T.DecimalType(12, 2)),
    T.StructField("country", T.StringType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("tier", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("duration_mins", T.IntegerType()),
    T.StructField("feature_used", T.StringType()),
    T.StructField("page_views", T.IntegerType()),
])

PRODUCT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("tier", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("churned", T.BooleanType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CUSTOMER_SNAPSHOT = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("churn_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("ltv", T.DecimalType(12, 2)),
    T.StructField("mrr", T.DecimalType(10, 2)),
    T.StructField("login_count", T.IntegerType()),
    T.StructField("feature_usage", T.IntegerType()),
    T.StructField("session_mins", T.DecimalType(10, 2)),
    T.StructField("ticket_count", T.LongType()),
    T.StructField("churned", T.BooleanType()),
    T.StructField("tenure_days", T.IntegerType()),
])

TABLES = {
    "plans": PLANS,
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "support_tickets": SUPPORT_TICKETS,
    "usage_metrics": USAGE_METRICS,
    "customer_docs": CUSTOMER_DOCS,
    "sessions": SESSIONS,
    "product_events": PRODUCT_EVENTS,
}

RELATIONAL = ["plans", "customers", "subscriptions", "support_tickets", "usage_metrics"]
DOCUMENTS = ["customer_docs", "sessions", "product_events"]

# Key column of each table (its first column).
KEYS = {name: schema.fields[0].name for name, schema in TABLES.items()}

# Declared SQL types of the relational schema, as (kind, width or precision, scale).
DECLARED_TYPES = {
    "plans": [("plan_id", "int"), ("plan_name", "varchar(50)"), ("tier", "varchar(20)"),
              ("monthly_price", "numeric(10,2)")],
    "customers": [("customer_id", "bigint"), ("name", "varchar(100)"), ("email", "varchar(150)"),
                  ("plan_id", "int"), ("signup_date", "date"), ("churn_date", "date"),
                  ("country", "varchar(50)"), ("ltv", "numeric(12,2)")],
    "subscriptions": [("subscription_id", "bigint"), ("customer_id", "bigint"), ("plan_id", "int"),
                      ("start_date", "date"), ("end_date", "date"), ("mrr", "numeric(10,2)"),
                      ("status", "varchar(20)")],
    "support_tickets": [("ticket_id", "bigint"), ("customer_id", "bigint"), ("created_at", "timestamp"),
                        ("resolved_at", "timestamp"), ("category", "varchar(50)"),
                        ("severity", "varchar(20)")],
    "usage_metrics": [("metric_id", "bigint"), ("customer_id", "bigint"), ("month", "date"),
                      ("login_count", "int"), ("feature_usage", "int"), ("session_mins", "numeric(10,2)")],
}

# NOT NULL columns of the relational schema beyond the generated keys.
NOT_NULL = {
    "plans": ["plan_id", "plan_name", "tier", "monthly_price"],
    "customers": ["name", "email", "signup_date"],
    "subscriptions": ["start_date", "mrr"],
    "support_tickets": ["created_at"],
    "usage_metrics": ["month"],
}

# Allowed values of the enumerated columns.
TIERS = ["free", "starter", "pro", "enterprise"]
STATUSES = ["active", "cancelled", "downgraded", "upgraded"]
SEVERITIES = ["low", "medium", "high", "critical"]

# Onboarding steps, in order.
ONBOARDING_STEPS = ["signup", "email_verified", "profile_completed", "first_feature_used",
                    "invited_team", "billing_setup", "active"]

# Country code to ISO-3 code, as the map chart reads them.
COUNTRY_ISO3 = {
    "US": "USA", "IN": "IND", "UK": "GBR", "AU": "AUS", "SG": "SGP", "KR": "KOR",
    "CN": "CHN", "MX": "MEX", "BR": "BRA", "CA": "CAN", "TW": "TWN", "VN": "VNM",
}
