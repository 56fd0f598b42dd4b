"""Standard labels for online transactions, mapped to their English and Thai variants."""

# Matched against the whole value.
GENDERS = {
    "M": ("m", "male", "man", "ชาย", "ผู้ชาย"),
    "F": ("f", "female", "woman", "หญิง", "ผู้หญิง"),
}

# Matched against the whole value.
ORDER_STATUSES = {
    "Completed": ("completed", "done"),
    "Processing": ("processing",),
    "Cancelled": ("cancelled", "cancel"),
    "Returned": ("returned",),
}

# Matched as substrings in this order, so "bank account" matches "cc" and maps to Credit Card.
PAYMENT_METHODS = {
    "Credit Card": ("credit", "cc", "บัตรเครดิต"),
    "PromptPay": ("prompt", "พร้อมเพย์"),
    "Cash on Delivery": ("cod", "delivery", "ปลายทาง", "เก็บเงิน"),
    "Bank Transfer": ("transfer", "bank", "โอน"),
}
