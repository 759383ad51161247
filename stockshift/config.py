"""Site constants of a migration run.

Every value the loads hard-wire (location ids, picking types, the size list,
offsets, id bases and the run timestamp) lives in one frozen object, so a site
with other ERP ids changes the config instead of the code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Size token searched for in item descriptions: two digits, S, XL, XXL or XXXL
# after white space and before white space or the end, or any single
# non-digit at the very end.
SIZE_PATTERN = (
    r"\s\d{2}$|\s\d{2}\s|\s\D$|\sS$|\sS\s|\sXL$|\sXL\s|\sXXL$|\sXXL\s"
    r"|\sXXXL$|\sXXXL\s|\sd$"
)

# Listed sizes at positions 0..10; positions 11..45 hold the numbers 11..45.
LISTED_SIZE_NAMES = ("ALL", "01", "2", "3", "4", "5", "O", "S", "M", "L", "XL")
NUMERIC_SIZES = range(11, 46)


def size_list() -> tuple[str, ...]:
    """The size attribute list: named sizes, then '11'..'45' at their value."""
    return LISTED_SIZE_NAMES + tuple(str(n) for n in NUMERIC_SIZES)


# Internal locations upserted by the location seed:
# (id, parent_path, insert name, insert complete_name, update name, update complete_name)
LOCATION_SEED = (
    (13, "", "HEAD OFFICE", "HO", "HO", "HO"),
    (12, "1/11/12/", "ABC DEPAN", "ABC DEPAN", "ABC DEPAN", "ABC DEPAN"),
    (11, "1/11/13/", "ABC BELAKANG", "ABC BELAKANG", "ABC BELAKANG", "ABC BELAKANG"),
    (14, "1/11/14/", "ABC DRAMAGA", "ABC DRAMAGA", "ABC DRAMAGA", "DRAMAGA"),
)

# Extract tables in staging order.
LOAD_ORDER = ("sup", "retst1", "retst2", "store", "rcv1", "rcv2", "inv", "till_journal")

# Till journal line kinds that become order lines; compared literally.
SALES_FLAGS = ("PLU", "RTN", "D%1")


@dataclass(frozen=True)
class SiteConfig:
    """Constants of one ERP site and one run."""

    run_ts: _dt.datetime = _dt.datetime(2024, 1, 1, 0, 0, 0)
    size_pattern: str = SIZE_PATTERN
    sizes: tuple[str, ...] = field(default_factory=size_list)
    load_order: tuple[str, ...] = LOAD_ORDER
    sales_flags: tuple[str, ...] = SALES_FLAGS
    location_seed: tuple = LOCATION_SEED
    # catalogue
    size_attribute_id: int = 1
    size_attribute_name: str = "SIZE"
    default_category_id: int = 1
    # receipts: written from the vendor location to the receiving location
    vendor_location_id: int = 8
    receipt_doc_dest_id: int = 12
    receipt_picking_dest_id: int = 13
    receipt_move_dest_id: int = 12
    receipt_picking_type_id: int = 1
    receipt_uom_qty: int = 2
    receipt_prefix: str = "WH/IN/"
    # returns
    return_id_offset: int = 100000
    store_location_offset: int = 10
    return_location_limit: int = 15
    return_source_location_id: int = 13
    return_move_source_id: int = 8
    return_move_dest_id: int = 12
    return_picking_type_id: int = 5
    return_prefix: str = "RET/"
    return_move_base: int = 10**15
    # received-stock flow
    received_location_id: int = 1
    received_dest_id: int = 11
    matched_picking_base: int = 10**10
    received_move_base: int = 2 * 10**15
    # warehouses
    warehouse_lot_stock_id: int = 1
    warehouse_view_location_id: int = 11
    company_id: int = 1
    # reports and key generation
    next_id_gap: int = 10
    image_category_id: int = 7103
    web_content_prefix: str = "/web/content/"
    prefix_len: int = 3
    code_width: int = 11


DEFAULT_CONFIG = SiteConfig()
