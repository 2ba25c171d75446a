"""Business vocabularies.

Only the role is a closed list. Every other domain is free text with suggested
values, which is why reports match substrings. The lists are module constants
so a deployment can pass its own to the operators that take them.
"""

from __future__ import annotations

# User roles.
ROLES = ("director", "accountant", "sales")

# Sales stages, in board order; a blank stage reads as the first one.
STAGES = ("Tiềm năng", "Đang tư vấn", "Đã báo giá", "Đã chốt", "Đã thanh toán")
DEFAULT_STAGE = STAGES[0]

# Suggested status values offered in the order forms.
CARGO_STATUS_OPTIONS = ("Đã nhận hàng", "Đã giao hàng", "Đang trung chuyển", "Đang làm hải quan", "Đã rời cảng")
PAYMENT_STATUS_OPTIONS = ("Đã thanh toán", "Chưa thanh toán")

# "chưa" means "not yet": a payment status or debt note holding it marks an owed order.
UNPAID_KEYWORD = "chưa"
# Cargo status keywords of a finished shipment ("delivered", "received").
DELIVERED_KEYWORDS = ("đã giao", "đã nhận")
# Label of an empty cargo status ("unknown").
UNKNOWN_STATUS = "Chưa rõ"
# Name shown for a note whose customer is gone ("unknown").
UNKNOWN_CUSTOMER = "(không rõ)"
# Goods shown for an order without goods ("no goods yet").
NO_GOODS = "(chưa có hàng)"
EM_DASH = "—"

# Status tone keyword lists, tested in this order: good, bad, warning.
TONE_GOOD = ("đã chốt", "đã thanh toán", "đã giao", "đã nhận", "hoàn tất", "done", "paid")
TONE_BAD = ("chưa", "từ chối", "hủy", "huỷ", "trễ", "delay", "nợ", "quá hạn")
TONE_WARNING = ("đang", "gửi báo giá", "tư vấn", "trung chuyển", "hải quan", "rời cảng", "chờ")

# Customer segment tiers: first match on the lower-cased segment wins.
TIER_RULES = (
    ("loyal", ("thường xuyên", "vip")),
    ("lost", ("đã mất",)),
    ("prospect", ("tư vấn",)),
    ("casual", ("vãng lai", "thi thoảng", "cũ")),
)
TIER_OTHER = "other"

# Workbook sheets, by the match key of their name.
SHEET_KINDS = {
    "ds khach hang": "customers",
    "chi tiet don hang": "orders",
    "chi tiet phi": "fees",
}

# Header labels of the customer sheet (match key -> column), in sheet order.
CUSTOMER_HEADERS = {
    "ma kh": "customer_code",
    "ngay nhap lieu": "entered_on",
    "ten khach hang": "customer_name",
    "ten cong ty": "company",
    "nguoi lien he": "contact_person",
    "email": "email",
    "so dien thoai": "phone",
    "phan loai": "segment",
    "quoc gia": "country",
    "kenh giao dich": "channel",
    "link nhom chat": "chat_link",
    "ngay sinh nhat": "birthday",
    "facebook": "facebook",
    "tinh trang hon nhan": "marital_status",
    "tinh cach": "personality",
    "ghi chu chung": "remarks",
}

# Header labels of the order sheet; "ten khach hang" is the customer link name.
ORDER_HEADERS = {
    "ma don hang": "order_code",
    "ngay dat hang": "order_date",
    "ten khach hang": "customer_link",
    "shipper": "shipper",
    "consignee": "consignee",
    "ten hang": "goods",
    "incoterm": "incoterm",
    "hinh thuc van chuyen": "transport_mode",
    "khoi luong": "quantity_text",
    "cang di": "origin_port",
    "cang den": "destination_port",
    "tinh trang giao dich": "deal_status",
    "lich su giao dich": "deal_history",
    "gia mua": "cost",
    "nha cung cap": "supplier",
    "gia ban": "revenue",
    "loi nhuan": "profit",
    "trang thai hang hoa": "cargo_status",
    "eta": "eta",
    "tinh trang thanh toan": "payment_status",
    "theo doi no": "debt_note",
}

# Header labels of the fee sheet; "ma don hang" is the order link code.
FEE_HEADERS = {
    "ma don hang": "order_link",
    "noi dung phi": "description",
    "so tien": "amount",
    "loai": "fee_type",
}

SHEET_HEADERS = {"customers": CUSTOMER_HEADERS, "orders": ORDER_HEADERS, "fees": FEE_HEADERS}

# Typed columns of the import; every other cell is text.
DATE_COLUMNS = ("entered_on", "birthday", "order_date", "eta")
AMOUNT_COLUMNS = ("cost", "revenue", "profit", "amount")

# Content fields of an order: all but id, customer_id, the amounts and the timestamps.
ORDER_CONTENT_FIELDS = (
    "order_code", "order_date", "shipper", "consignee", "goods", "incoterm", "transport_mode",
    "quantity_text", "origin_port", "destination_port", "deal_status", "deal_history",
    "supplier", "cargo_status", "eta", "payment_status", "debt_note",
)
