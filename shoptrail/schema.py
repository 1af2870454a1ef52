"""Input schemas and shopping action names."""

CLICK = "click"
COLLECT = "collect"
CART = "cart"
BUY = "buy"
REFUND = "refund"

# Purchase funnel, in order: view an item, save it as a favourite, add it to the cart, buy it.
FUNNEL_STEPS = (CLICK, COLLECT, CART, BUY)

# One row per user action. All columns are nullable; timestamp is in Unix seconds.
BEHAVIOR_COLUMNS = ("user_id", "item_id", "action", "timestamp", "category")
BEHAVIOR_SCHEMA = (
    "user_id string, item_id string, action string, timestamp bigint, category string"
)

# A path consists of all events for one (user, item) pair.
PATH_KEYS = ("user_id", "item_id")

# One row per received message, including duplicates. A redelivered message differs only in received_at.
FEED_SCHEMA = f"message_id bigint, received_at bigint, {BEHAVIOR_SCHEMA}"
MESSAGE_COLUMNS = ("message_id", *BEHAVIOR_COLUMNS)
MESSAGE_SCHEMA = f"message_id bigint, {BEHAVIOR_SCHEMA}"

# One row per line of a text file, with its file name and line number.
LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
