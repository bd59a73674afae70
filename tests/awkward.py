"""Test tables for a small raffle operator, covering the data quality issues the jobs must handle.

All data is synthetic, including the deliberately corrupted names, dates and channels.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TODAY = date(2025, 2, 14)
PRICE = Decimal("49.90")

PRODUCTS = {1: "Sueño", 2: 'Casa, "grande"', 3: "Auto\nrojo 🚗"}
CLOSE_DATES = [
    date(2023, 3, 20),
    date(2023, 11, 9),
    date(2024, 3, 15),
    date(2024, 9, 2),
]
CLOSE_DATES += [TODAY + timedelta(15)]

CHANNELS = ["App"] * 6 + ["Membresias"] * 3
CHANNELS += [
    None,
    "",
    "membresias",
    "Membresías",
    "Membresias ",
    ' a,"b"\\',
    "two\nlines",
]

INVALID_DATES = [None, "", "soon", "0000-01-01", "2024-02-30", "2024-13-01", "24-03-01"]
INVALID_DATES += [
    "01/03/2024",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-03-01T00",
    "٢٠٢٤-٠٣-٠١",
]

EDGE_CASE_CAMPAIGNS = [
    (901, "One day", "2024-05-10", PRICE, 100),
    (902, "Only late", "2024-5-10", PRICE, 100),
    (903, "No issue", "2024-05-10", None, 0),
    (904, "Unknown issue", "2024-05-10", PRICE, None),
    (905, "Unsold", "2024-05-10", PRICE, 100),
    (906, "Two closes", "2024-05-10", PRICE, 100),
    (906, "Two closes again", "2024-05-11", PRICE, 100),
    (907, "Twin", "2024-05-10", PRICE, 100),
    (908, "Twin", "never", PRICE, 200),
    (909, "", "2024-05-10", PRICE, 100),
    (910, None, "2024-05-10", PRICE, 100),
    (None, "No id", "2024-05-10", PRICE, 100),
    (None, None, None, None, None),
    (None, None, None, None, None),
    (911, "Refunded", "2024-05-10", PRICE, 10),
    (2**62, "Huge id", "2024-05-10", None, 40),
]


def campaign_name(product: int, edition: int) -> str:
    return f"{PRODUCTS[product]} {edition}"


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "raffle_editions": _editions(),
        "product_filters": [(1, 2), (2, 1), (8, 1), (9, 99)],
        "ledger_a_tickets": _tickets(rng, [11, 12, 13, 21, 25, 31, 77]),
        "ledger_a_receipts": _receipts(rng, [11, 12, 13, 21, 25, 31, 78]),
        "ledger_b_tickets": _tickets(rng, [1, 2, 5]),
        "ledger_b_receipts": _receipts(rng, [1, 2, 5, 12]),
        "purchases": _purchases(rng),
        "campaigns": _campaigns(),
        "physical_feed": _feed(rng, members_in={1}),
        "digital_feed": _feed(rng, members_in={1, 2}),
        "forecast_requests": _requests(),
    }


def _regular_campaigns() -> list[tuple[int, int, date, int]]:
    return [
        (product, edition, close_date, 150 + 40 * product + 10 * edition)
        for product in PRODUCTS
        for edition, close_date in enumerate(CLOSE_DATES, 1)
    ]


def _campaigns() -> list[tuple]:
    rows = [
        (p * 100 + e, campaign_name(p, e), str(close_date), PRICE, issue_size)
        for p, e, close_date, issue_size in _regular_campaigns()
    ]
    return rows + rows[:2] + EDGE_CASE_CAMPAIGNS


def _editions() -> list[tuple]:
    start_date = date(2025, 1, 1)
    draw_date = date(2025, 4, 1)
    rows = [
        (
            p,
            e,
            p * 10 + e,
            campaign_name(p, e),
            issue_size,
            PRICE,
            close_date - timedelta(45),
            close_date + timedelta(1),
        )
        for p, e, close_date, issue_size in _regular_campaigns()
    ]
    rows += [
        rows[1],
        (2, 5, None, campaign_name(2, 5), 999, None, start_date, draw_date),
        (1, 7, 12, campaign_name(2, 1), 50, Decimal("10.00"), TODAY, draw_date),
        (1, 7, 13, None, 50, PRICE, start_date, draw_date),
        (2, 9, 25, "", None, None, start_date, draw_date),
        (3, 6, 36, "Ends today", 50, PRICE, start_date, TODAY),
        (3, 8, 38, "Refunded", 11, PRICE, None, draw_date),
        (None, 1, 11, "No product", 50, PRICE, start_date, draw_date),
        (1, None, 11, "No edition", 50, PRICE, start_date, draw_date),
    ]
    return [(game_id, *row) for game_id, row in enumerate(rows, 1)]


def _feed(rng: random.Random, members_in: set[int]) -> list[tuple]:
    """Generate feed lines; the latest edition has member sales only for `members_in` products."""

    def make_line(
        campaign_id: int | None,
        sale_date: date,
        tickets: int | None,
        channel: str | None,
    ) -> tuple:
        date_str = rng.choice(
            [str(sale_date), f"{sale_date.year}-{sale_date.month}-{sale_date.day}"]
        )
        day_id = int(
            f"{(sale_date - date(1899, 12, 30)).days}{(campaign_id or 0) % 1000}"
        )
        loaded_on = sale_date + timedelta(rng.choice([1] * 8 + [-1, 2, 30]))
        day_id, loaded_on = rng.choice(
            [(day_id, loaded_on)] * 20 + [(None, loaded_on), (day_id + 1, None)]
        )
        return (campaign_id, day_id, date_str, tickets, channel, loaded_on)

    rows = []
    for product, edition, close_date, _ in _regular_campaigns():
        channels = (
            CHANNELS
            if edition < len(CLOSE_DATES) or product in members_in
            else ["App", None]
        )
        for days_left in range(24 + 3 * edition + product, -3, -1):
            sale_date = close_date - timedelta(days_left)
            sales_multiplier = 3 if days_left < 4 * product else 1
            for _ in range(rng.choice([0, 1, 1, 2]) * (sale_date <= TODAY)):
                tickets = rng.choice([1, 1, 2, 3, 5, 0, -1, None])
                channel = rng.choice(channels)
                sale = make_line(
                    product * 100 + edition,
                    sale_date,
                    tickets and tickets * sales_multiplier,
                    channel,
                )
                rows += [sale] * rng.choice([1, 1, 1, 2])
    close_date = date(2024, 5, 10)
    rows += [make_line(901, close_date - timedelta(days), 4, "App") for days in (1, 0)]
    rows += [
        make_line(902, close_date + timedelta(days), 4, "Membresias") for days in (0, 3)
    ]
    rows += [
        make_line(911, close_date - timedelta(d), n, "App")
        for d, n in ((9, 10), (4, -10), (0, None))
    ]
    for campaign_id in (903, 904, 906, 907, 909, 910, 2**62, 999, -5, None):
        rows += [
            make_line(campaign_id, close_date - timedelta(d), 2, "App")
            for d in (9, 8, 6, 5, 3, 2, 1)
        ]
    rows += [(103, None, date_str, 7, "App", TODAY) for date_str in INVALID_DATES]
    rng.shuffle(rows)
    return rows


def _requests() -> list[tuple]:
    def campaign_names(product: int, *editions: int) -> list[str]:
        return [campaign_name(product, edition) for edition in editions]

    first, second, third = (campaign_name(product, 5) for product in PRODUCTS)
    all_campaigns = [
        campaign_name(product, edition)
        for product, edition, _, _ in _regular_campaigns()
    ]
    rows = [
        ("national", first, 250, "2/3/2025", campaign_names(1, 1, 3, 5)),
        ("national", first, 0, "03/03/2025", campaign_names(1, 2, 4)),
        ("digital", first, 120, "2/3/2025", campaign_names(1, 4, 2, 2, 5)),
        (
            "national",
            second,
            90,
            "2/3/2025",
            [None, "Nobody", *campaign_names(2, 3, 5)],
        ),
        ("digital", second, 300, "1/3/2025", campaign_names(2, 5)),
        ("national", third, 300, "2/3/2025", campaign_names(3, 1, 4, 2, 5)),
        ("digital", third, 300, "2/3/2025", [*campaign_names(3, 4), None, third]),
        ("national", third, 300, "2/3/2025", campaign_names(3, 4)),
        ("national", "Huge id", 50, "10/5/2024", all_campaigns),
        ("national", "Unknown issue", 50, "10/5/2024", ["Refunded", "Huge id"]),
        ("National", first, 250, "2/3/2025", campaign_names(1, 1, 5)),
        ("national", first, 250, "31/02/2025", campaign_names(1, 1, 5)),
        ("national", first, 250, "2025-03-02", campaign_names(1, 1, 5)),
        ("national", first + " ", 250, "2/3/2025", campaign_names(1, 1, 5)),
        ("national", "One day", 250, "2/3/2025", [*campaign_names(1, 1), "One day"]),
        ("national", first, 250, "2/3/2025", ["No issue", first]),
        ("digital", first, 250, "2/3/2025", ["One day", first]),
        ("national", first, 250, "2/3/2025", ["Refunded"]),
        ("national", third, 250, "2/3/2025", []),
    ]
    return [(request_id, *row) for request_id, row in enumerate(rows, 1)]


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Return a timestamp that may be null, have microseconds, or fall in a DST gap."""
    day = rng.choice(
        [datetime(2024, 3, 10), datetime(2024, 12, 31), datetime(2025, 1, 15)]
    )
    time_of_day = rng.choice(
        [timedelta(0), timedelta(hours=2.5), timedelta(days=1, microseconds=-1)]
    )
    return rng.choice([day + time_of_day] * 9 + [None])


def _tickets(rng: random.Random, draws: list[int]) -> list[tuple]:
    statuses = [1, 1, 2, 3, 6, 0, 4, None]
    choices = ([*range(1, 20), None], [*draws, None], [1, 2, None], statuses)
    rows = [tuple(map(rng.choice, choices)) for _ in range(25 * len(draws))]
    return rows + rows[:15]


def _receipts(rng: random.Random, draws: list[int]) -> list[tuple]:
    choices = ([*range(1, 22), None], [*draws, None])
    rows = [
        (*map(rng.choice, choices), _random_timestamp(rng))
        for _ in range(25 * len(draws))
    ]
    return rows + rows[:15]


def _purchases(rng: random.Random) -> list[tuple]:
    product_editions = [
        (1, 5, campaign_name(1, 5)),
        (3, 5, campaign_name(3, 5)),
        (2, 9, ""),
        (1, 5, " x "),
        (None,) * 3,
    ]
    tags = [
        "EPE5",
        "TST",
        "DXVL7",
        "SDXVDL7",
        "SMS1",
        "SDX7",
        "epe5",
        " AVT",
        "Ñ🚗",
        "",
        None,
    ]
    rows = [
        (
            rng.randrange(300),
            *rng.choice(product_editions),
            rng.choice([1, 2, 5, -1, None]),
            rng.choice([PRICE, Decimal("0.05"), None]),
            rng.choice(CHANNELS),
            rng.choice([34, 1, 2, 3, None]),
            _random_timestamp(rng),
            rng.choice(tags),
        )
        for _ in range(400)
    ]
    for product, edition, close_date, _ in _regular_campaigns():
        for days_left in range(30, 16, -1):
            purchased_at = datetime.fromordinal(close_date.toordinal() - days_left)
            line_item = (
                product,
                edition,
                campaign_name(product, edition),
                rng.randint(1, 9),
                PRICE,
            )
            channel_and_office = (rng.choice(CHANNELS), rng.choice([34, 1]))
            rows.append(
                (len(rows), *line_item, *channel_and_office, purchased_at, "SOE1")
            )
    return rows + rows[:40]
