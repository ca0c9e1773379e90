"""Status and label texts.

The stored data speaks Polish; these literals are data and are compared exactly (case, spaces and
diacritics matter).  They are kept here, in one place, in their natural order.
"""

# Order header statuses: new, in progress, paid, completed.
ORDER_NEW = "Nowe"
ORDER_IN_PROGRESS = "Realizowane"
ORDER_PAID = "Opłacone"
ORDER_COMPLETED = "Zakończone"
OPEN_ORDER_STATUSES = (ORDER_NEW, ORDER_IN_PROGRESS)

# Order line statuses: waiting, in progress, in production, ready.
LINE_WAITING = "Oczekuje"
LINE_IN_PROGRESS = "W realizacji"
LINE_IN_PRODUCTION = "W produkcji"
LINE_READY = "Gotowe"

# Payment statuses: settled, cancelled (others such as pending or refunded exist in the data).
PAYMENT_SETTLED = "Zrealizowana"
PAYMENT_CANCELLED = "Anulowana"

# Production order statuses: planned, in production, completed.
PRODUCTION_PLANNED = "Planowane"
PRODUCTION_IN_PROGRESS = "W produkcji"
PRODUCTION_COMPLETED = "Zakończone"
OPEN_PRODUCTION_STATUSES = (PRODUCTION_PLANNED, PRODUCTION_IN_PROGRESS)

# Stock labels: out of stock, low stock, available.
STOCK_OUT = "Brak w magazynie"
STOCK_LOW = "Niski stan"
STOCK_AVAILABLE = "Dostępny"

# Availability of a requested quantity: fully, partly, not available.
AVAILABLE_FULL = "Dostępny"
AVAILABLE_PARTIAL = "Częściowo dostępny"
AVAILABLE_NONE = "Niedostępny"

# Customer types in the directory view: individual, company, unknown.
DIRECTORY_INDIVIDUAL = "Indywidualny"
DIRECTORY_COMPANY = "Firma"
DIRECTORY_UNKNOWN = "Nieznany"

# Customer types in the customer listing.
LISTING_INDIVIDUAL = "individual"
LISTING_COMPANY = "company"

# Product groups, matched in this order: a lower-cased name fragment, then the group.
PRODUCT_GROUP_RULES = (
    (("krzes",), "Krzesła"),
    (("biurko", "desk"), "Biurka"),
    (("fotel",), "Fotele"),
    (("stojak",), "Stojaki"),
    (("tablic",), "Tablice"),
)
PRODUCT_GROUP_OTHER = "Inne"
