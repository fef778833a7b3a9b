"""Constants for the numeric codes returned by the order service."""

# Values of delivery_type and order_method.
DELIVERY = 1
PICKUP = 2

# Values of a payment's status and of an order's payment_status.
PAID = 1
FAILED = 2
REFUNDED = 3

# Sentinel promotion id for a discount applied manually by staff; not a real promotion.
MANUAL_DISCOUNT = 0

# Payment method types that set each flag in the payment-method dimension.
PAYMENT_METHOD_FLAGS = {"is_digital": (1, 2), "is_card": (3,), "is_cash": (2,)}

# Payment method type for each count in the daily restaurant metrics. Existing reports
# rely on "card" meaning type 4 here and type 3 in the dimension.
PAYMENT_MIX = {"cash_payments": 2, "card_payments": 4, "reward_points": 1}

# Valid range of review ratings.
MIN_RATING = 1
MAX_RATING = 5
