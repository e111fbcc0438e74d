"""Column names and categorical values shared across the library."""

ACCOUNT_ID = "account_id_hashed"
USER_ID = "user_id_hashed"
ACCOUNT_TYPE = "account_type"
ACCOUNT_STATUS = "account_status"
TRANSACTION_COUNT = "transactions_num"
DATE_DAY = "date_day"

DAILY_ACTIVE = "daily_active_users"
SEVEN_DAY_ACTIVE = "seven_day_active_users"
OPEN_USERS = "users_with_open_account"
ACTIVE_RATE = "seven_day_active_rate"

# Lifecycle statuses, in tie-break order for events with the same timestamp.
STATUSES = ("created", "closed", "reopened")

# Sentinels for a value that is missing in the source, and one that does not apply to the event.
NOT_INFORMED = "not_informed"
NOT_APPLIED = "not_applied"

# Account product types, and all accepted values of the dimension's type column.
PRODUCT_TYPES = ("uk_retail", "uk_retail_joint", "uk_retail_pot")
ACCEPTED_TYPES = (*PRODUCT_TYPES, NOT_INFORMED, NOT_APPLIED)
