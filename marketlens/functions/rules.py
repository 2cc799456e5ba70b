"""Default rule lists and thresholds.

Every list is ordered: the first rule that matches wins, which is not the same
as the leftmost keyword in the text. All values are plain data so callers can
pass their own lists to the functions that use them.
"""

from __future__ import annotations

# Site origin used to make relative advert links absolute.
DEFAULT_ORIGIN = "https://www.soko-market.example"

# Placeholder guid that the site gives to many unrelated adverts.
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"

CATEGORIES = ("cars", "phones", "property")

# Location keys (lower case) and the town each maps to, in match order.
LOCATION_RULES: tuple[tuple[str, str], ...] = (
    ("nairobi", "Nairobi"),
    ("mombasa", "Mombasa"),
    ("kisumu", "Kisumu"),
    ("nakuru", "Nakuru"),
    ("eldoret", "Eldoret"),
    ("thika", "Thika"),
    ("ruiru", "Ruiru"),
    ("kikuyu", "Kikuyu"),
    ("machakos", "Machakos"),
    ("meru", "Meru"),
    ("nyeri", "Nyeri"),
    ("kitale", "Kitale"),
    ("malindi", "Malindi"),
    ("garissa", "Garissa"),
    ("kisii", "Kisii"),
    ("kakamega", "Kakamega"),
    ("embu", "Embu"),
    ("athi river", "Athi River"),
    ("ongata rongai", "Ongata Rongai"),
    ("limuru", "Limuru"),
    ("ngong", "Ngong"),
    ("westlands", "Nairobi"),
    ("karen", "Nairobi"),
    ("kilimani", "Nairobi"),
    ("lavington", "Nairobi"),
    ("parklands", "Nairobi"),
    ("eastleigh", "Nairobi"),
    ("kasarani", "Nairobi"),
    ("embakasi", "Nairobi"),
    ("langata", "Nairobi"),
    ("south b", "Nairobi"),
    ("south c", "Nairobi"),
    ("kileleshwa", "Nairobi"),
    ("upperhill", "Nairobi"),
    ("upper hill", "Nairobi"),
    ("cbd", "Nairobi"),
    ("industrial area", "Nairobi"),
    ("ruaraka", "Nairobi"),
    ("roysambu", "Nairobi"),
    ("zimmerman", "Nairobi"),
    ("githurai", "Nairobi"),
    ("kayole", "Nairobi"),
    ("komarock", "Nairobi"),
    ("donholm", "Nairobi"),
    ("buruburu", "Nairobi"),
    ("umoja", "Nairobi"),
    ("pipeline", "Nairobi"),
    ("fedha", "Nairobi"),
    ("utawala", "Nairobi"),
    ("syokimau", "Nairobi"),
    ("kitengela", "Nairobi"),
    ("juja", "Thika"),
    ("nyali", "Mombasa"),
    ("bamburi", "Mombasa"),
    ("shanzu", "Mombasa"),
    ("likoni", "Mombasa"),
    ("diani", "Mombasa"),
    ("mvita", "Mombasa"),
    ("kisauni", "Mombasa"),
)

# Open car-make list: the make is spelled as listed; no match falls back to
# the title's first word.
OPEN_CAR_MAKES: tuple[str, ...] = (
    "Toyota", "Nissan", "Mitsubishi", "Subaru", "Honda", "Mazda",
    "Isuzu", "Mercedes", "BMW", "Volkswagen", "Audi", "Ford",
    "Hyundai", "Kia", "Land Rover", "Range Rover", "Peugeot",
    "Suzuki", "Jeep", "Lexus", "Volvo", "Fiat", "Renault",
    "Chevrolet", "Dodge", "Porsche", "Jaguar", "Mini", "Alfa",
    "Ssangyong", "Tata", "Mahindra", "BYD", "Great Wall",
    "Changan", "Lifan", "JAC", "Foton", "DFSK", "Haval",
)

# Closed car-make list used by the make mart: (upper-case pattern, label).
CLOSED_CAR_MAKES: tuple[tuple[str, str], ...] = (
    ("TOYOTA", "Toyota"),
    ("NISSAN", "Nissan"),
    ("MITSUBISHI", "Mitsubishi"),
    ("SUBARU", "Subaru"),
    ("HONDA", "Honda"),
    ("MAZDA", "Mazda"),
    ("ISUZU", "Isuzu"),
    ("MERCEDES", "Mercedes"),
    ("BMW", "BMW"),
    ("VOLKSWAGEN", "Volkswagen"),
    ("VW", "Volkswagen"),
    ("AUDI", "Audi"),
    ("FORD", "Ford"),
    ("HYUNDAI", "Hyundai"),
    ("KIA", "Kia"),
    ("LAND ROVER", "Land Rover"),
    ("RANGE ROVER", "Land Rover"),
    ("PEUGEOT", "Peugeot"),
    ("SUZUKI", "Suzuki"),
    ("JEEP", "Jeep"),
    ("LEXUS", "Lexus"),
    ("VOLVO", "Volvo"),
    ("RENAULT", "Renault"),
    ("FIAT", "Fiat"),
    ("CHEVROLET", "Chevrolet"),
    ("PORSCHE", "Porsche"),
    ("JAGUAR", "Jaguar"),
    ("MINI", "Mini"),
    ("SSANGYONG", "SsangYong"),
    ("TATA", "Tata"),
    ("MAHINDRA", "Mahindra"),
    ("BYD", "BYD"),
    ("HAVAL", "Haval"),
    ("GREAT WALL", "Great Wall"),
    ("CHANGAN", "Changan"),
    ("FOTON", "Foton"),
)

# Full phone-brand list: keyword (matched lower-cased) and the brand it gives.
FULL_PHONE_BRANDS: tuple[tuple[str, str], ...] = (
    ("Samsung", "Samsung"),
    ("iPhone", "iPhone"),
    ("Apple", "iPhone"),
    ("Tecno", "Tecno"),
    ("Infinix", "Infinix"),
    ("Itel", "Itel"),
    ("Huawei", "Huawei"),
    ("Xiaomi", "Xiaomi"),
    ("Redmi", "Redmi"),
    ("Nokia", "Nokia"),
    ("Motorola", "Motorola"),
    ("Oppo", "Oppo"),
    ("Vivo", "Vivo"),
    ("Realme", "Realme"),
    ("OnePlus", "OnePlus"),
    ("Google", "Google"),
    ("Sony", "Sony"),
    ("LG", "LG"),
    ("HTC", "HTC"),
    ("Lenovo", "Lenovo"),
    ("Alcatel", "Alcatel"),
)

# Report phone-brand list: (upper-case pattern, label).
REPORT_PHONE_BRANDS: tuple[tuple[str, str], ...] = (
    ("SAMSUNG", "Samsung"),
    ("IPHONE", "iPhone"),
    ("APPLE", "iPhone"),
    ("TECNO", "Tecno"),
    ("INFINIX", "Infinix"),
    ("ITEL", "Itel"),
    ("HUAWEI", "Huawei"),
    ("XIAOMI", "Xiaomi"),
    ("REDMI", "Xiaomi"),
    ("NOKIA", "Nokia"),
    ("OPPO", "Oppo"),
    ("VIVO", "Vivo"),
    ("REALME", "Realme"),
    ("MOTOROLA", "Motorola"),
)

# Price tiers: category -> (budget upper bound, mid upper bound), inclusive.
PRICE_TIER_BOUNDS: dict[str, tuple[float, float]] = {
    "cars": (500_000, 2_000_000),
    "phones": (10_000, 50_000),
    "property": (15_000, 50_000),
}
DEFAULT_TIER_BOUNDS: tuple[float, float] = (10_000, 100_000)

# Car price bands: (exclusive upper bound, label, sort order); the last band
# has no upper bound.
PRICE_BANDS: tuple[tuple[float | None, str, int], ...] = (
    (200_000, "Under 200K", 1),
    (500_000, "200K – 500K", 2),
    (1_000_000, "500K – 1M", 3),
    (2_000_000, "1M – 2M", 4),
    (5_000_000, "2M – 5M", 5),
    (None, "Over 5M", 6),
)

# Words in a shown price that mean "no fixed price".
NO_PRICE_WORDS: tuple[str, ...] = ("negotiable", "neg.", "contact", "call", "n/a", "free offer")

# Currency markers removed from a shown price, in this order.
CURRENCY_MARKERS: tuple[str, ...] = ("ksh", "ks", "kes")

# Markers of a wrapped value in the page payload and the slot sentinels.
WRAPPER_MARKERS: tuple[str, ...] = ("ShallowReactive", "Reactive", "Ref", "ShallowRef", "Raw")
SENTINELS: dict[int, object] = {12: False, 32: True, 17: None}

# Condition words accepted from an advert's attributes.
CONDITION_WORDS: tuple[str, ...] = ("new", "used")
