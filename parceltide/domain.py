"""Marketplace domain constants and business thresholds."""

from datetime import timedelta

# Event topics.
ORDERS_TOPIC = "order_placed"
SHIPMENTS_TOPIC = "shipment_created"
SCANS_TOPIC = "delivery_update"
ACTIVITY_TOPIC = "seller_activity"
TOPICS = (ORDERS_TOPIC, SHIPMENTS_TOPIC, SCANS_TOPIC, ACTIVITY_TOPIC)

EVENT_VERSION = "1.0"

# Order-to-delivery SLA in hours, by product category.
SLA_HOURS = {
    "bed_bath_table": 168,
    "health_beauty": 120,
    "sports_leisure": 144,
    "computers_accessories": 96,
    "furniture_decor": 192,
}

# Allowed values for enumerated event fields.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")
CARRIERS = ("CORREIOS", "JADLOG", "TOTAL", "AZUL_CARGO")
ACTIVITY_TYPES = (
    "listing_created",
    "listing_updated",
    "response_sent",
    "review_replied",
)
OPEN_STATUSES = ("in_transit", "out_for_delivery", "failed_attempt")
FINAL_STATUSES = ("delivered", "returned")
SCAN_STATUSES = OPEN_STATUSES + FINAL_STATUSES

# Tags added to events by fault injection, and the subset that marks duplicates.
FAULT_TYPES = ("late_arrival", "duplicate", "null_field", "requeue")
DUPLICATE_FAULT_TYPES = ("duplicate", "requeue")

# Placeholder zone reported by scans during a zone blackout.
UNKNOWN_ZONE = "000"

# Window sizes of the views.
SLA_WINDOW = timedelta(minutes=5)
ZONE_WINDOW = timedelta(minutes=5)
HEALTH_WINDOW = timedelta(hours=1)
ALERT_WINDOW = timedelta(hours=1)
ALERT_SLIDE = timedelta(minutes=15)

# Alert thresholds.
LOW_SCORE_THRESHOLD = 3.5
PICKUP_LIMIT = timedelta(hours=48)
SHIPPING_LIMIT = timedelta(hours=2)

# Watermark delay by operating mode: how far an event may lag behind its topic before it is dropped.
WATERMARK_LAGS = {"standard": timedelta(minutes=5), "fault": timedelta(hours=6)}
STANDARD_WATERMARK_LAG = WATERMARK_LAGS["standard"]

# Intervals for syncing the SLA view to the result store and reconciling the stored results.
SYNC_INTERVAL = timedelta(seconds=30)
RECONCILE_INTERVAL = timedelta(minutes=5)

# Composite primary key of the SLA tables.
SLA_KEY = ("window_start", "seller_id", "product_category", "state_code")
