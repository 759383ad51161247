"""Lazy DataFrames of one migration run over one data folder.

:class:`RunViews` wires the operators together once: staged items, the
rollup and its members, templates and variants, receipt and return documents,
pickings, moves and the received-stock flow.  Each attribute is built on
first use and is a lazy DataFrame, so a job pays only for what it reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.operators import catalogue as cat
from stockshift.operators import received as rec
from stockshift.operators import stock as stk
from stockshift.operators.items import staged_items
from stockshift.operators.keys import sequence_offsets, with_sequence
from stockshift.operators.merge import conform
from stockshift.operators.reports import MOVE_SCHEMA, PICKING_SCHEMA
from stockshift.sources.extracts import Extracts
from stockshift.sources.tables import TableStore, checkpoint_root


class RunViews:
    def __init__(self, spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG, fmt: str | None = None):
        checkpoint_root(spark)
        self.spark = spark
        self.cfg = cfg
        self.x = Extracts(spark, data_dir, fmt)

    def pin(self, *names: str) -> "RunViews":
        """Checkpoint shared views so later outputs read them instead of recomputing.

        Views built afterwards pick up the checkpointed frame; call this
        before asking for anything that depends on them.
        """
        for n in names:
            self.__dict__[n] = getattr(self, n).checkpoint(eager=True)
        return self

    def pin_catalogue(self) -> "RunViews":
        """Checkpoint the rollup members once; groups, templates and variants then derive from them."""
        if "members" not in self.__dict__ or "groups" not in self.__dict__:
            self.pin("members")
            self.__dict__["groups"] = cat.groups_from_members(self.members)
        return self

    # --- staging -------------------------------------------------------------
    def sequenced(self, name: str) -> DataFrame:
        """Live rows of an extract with ``nomor``, the counter across the load order."""
        order = list(self.cfg.load_order)
        pos = order.index(name)
        offsets = sequence_offsets([self.x.live(t) for t in order[: pos + 1]])
        return with_sequence(self.x.live(name), pos, offsets)

    @cached_property
    def staged_items(self) -> DataFrame:
        return staged_items(self.x.live("inv"), self.cfg)

    # --- catalogue -----------------------------------------------------------
    @cached_property
    def categories(self) -> DataFrame:
        return cat.categories(self.x.live("inv"))

    @cached_property
    def rollup_rows(self) -> DataFrame:
        return cat.rollup_input(self.staged_items, self.x.live("sup"), self.categories)

    @cached_property
    def rollup(self) -> DataFrame:
        return cat.product_rollup(self.rollup_rows)

    @cached_property
    def groups(self) -> DataFrame:
        return cat.group_summary(self.rollup_rows)

    @cached_property
    def members(self) -> DataFrame:
        g = self.groups.select(*cat.GROUP_KEYS, F.col("id").alias("rollup_id"))
        return cat.rollup_members(self.rollup_rows, g)

    @cached_property
    def templates(self) -> DataFrame:
        return cat.product_templates(self.groups)

    @cached_property
    def templates_enriched(self) -> DataFrame:
        return cat.product_templates_enriched(self.groups, self.cfg)

    @cached_property
    def variants(self) -> DataFrame:
        return cat.product_variants(self.members)

    @cached_property
    def variant_ids(self) -> DataFrame:
        """Variant ids, written once: lookups then join a table of known size that no aggregate follows."""
        return TableStore.fresh(self.spark, "variant-ids").write("ids", self.variants.select("id"))

    # --- receipts ------------------------------------------------------------
    @cached_property
    def receipt_lines(self) -> DataFrame:
        return self.sequenced("rcv2")

    @cached_property
    def receipt_headers(self) -> DataFrame:
        return stk.valid_receipt_headers(self.x.live("rcv1"), self.cfg)

    @cached_property
    def receipt_header_rejects(self) -> DataFrame:
        return stk.receipt_header_rejects(self.x.live("rcv1"), self.cfg)

    @cached_property
    def receipt_documents(self) -> DataFrame:
        return stk.receipt_documents(self.receipt_headers, self.receipt_lines, self.cfg)

    @cached_property
    def receipt_pickings(self) -> DataFrame:
        return stk.receipt_pickings(self.receipt_headers, self.cfg)

    @cached_property
    def _receipt_split(self):
        return stk.classify_receipt_lines(self.receipt_lines, self.receipt_headers, self.variant_ids)

    @cached_property
    def receipt_line_rejects(self) -> DataFrame:
        return self._receipt_split[1].select("nomor", "ponum", "invcode", "qty", "reason")

    @cached_property
    def receipt_moves(self) -> DataFrame:
        return stk.receipt_moves(self._receipt_split[0], self.receipt_pickings, self.cfg)

    # --- returns -------------------------------------------------------------
    @cached_property
    def return_headers(self) -> DataFrame:
        return stk.return_headers(self.x.live("retst1"), self.cfg)

    @cached_property
    def return_lines(self) -> DataFrame:
        return self.x.live("retst2")

    @cached_property
    def return_documents(self) -> DataFrame:
        return stk.return_documents(self.return_headers, self.return_lines)

    @cached_property
    def return_winners(self) -> DataFrame:
        return stk.return_winners(self.return_headers, self.receipt_pickings.select("id"), self.cfg)

    @cached_property
    def return_pickings(self) -> DataFrame:
        return stk.return_pickings(self.return_winners, self.cfg)

    @cached_property
    def return_rejects(self) -> DataFrame:
        return stk.return_rejects(self.return_headers, self.return_lines, self.receipt_pickings.select("id"))

    @cached_property
    def return_reject_lines(self) -> DataFrame:
        return stk.return_reject_lines(self.return_headers, self.return_lines, self.receipt_pickings.select("id"))

    @cached_property
    def _return_split(self):
        return stk.return_move_candidates(self.return_headers, self.return_lines, self.return_winners,
                                          self.variant_ids)

    @cached_property
    def return_line_rejects(self) -> DataFrame:
        return self._return_split[1]

    @cached_property
    def return_moves(self) -> DataFrame:
        return stk.return_moves(self._return_split[0], self.cfg.return_move_base, self.cfg)

    # --- all documents -------------------------------------------------------
    @cached_property
    def pickings(self) -> DataFrame:
        from pyspark.sql.types import _parse_datatype_string

        schema = _parse_datatype_string(PICKING_SCHEMA)
        return conform(self.receipt_pickings, schema).unionByName(conform(self.return_pickings, schema))

    @cached_property
    def moves(self) -> DataFrame:
        from pyspark.sql.types import _parse_datatype_string

        schema = _parse_datatype_string(MOVE_SCHEMA)
        return conform(self.receipt_moves, schema).unionByName(conform(self.return_moves, schema))

    @cached_property
    def unnumbered_return_moves(self) -> DataFrame:
        return stk.return_moves(self._return_split[0], None, self.cfg)

    @cached_property
    def unnumbered_moves(self) -> DataFrame:
        """All moves for reports, which use neither move ids nor the load counter."""
        from pyspark.sql.types import _parse_datatype_string

        schema = _parse_datatype_string(MOVE_SCHEMA)
        lines = self.x.live("rcv2").withColumn("nomor", F.col("record"))
        good, _ = stk.classify_receipt_lines(lines, self.receipt_headers, self.variant_ids)
        received = stk.receipt_moves(good, self.receipt_pickings, self.cfg).withColumn("id", F.lit(None).cast("bigint"))
        return conform(received, schema).unionByName(conform(self.unnumbered_return_moves, schema))

    # --- received-stock flow -------------------------------------------------
    @cached_property
    def received_headers(self) -> DataFrame:
        return rec.received_headers(self.x.live("rcv1"), self.cfg)

    @cached_property
    def received_documents(self) -> DataFrame:
        return rec.received_documents(self.received_headers, self.x.live("rcv2"), self.cfg)

    @cached_property
    def matched_pickings(self) -> DataFrame:
        return rec.match_pickings(self.received_headers, self.cfg.matched_picking_base, self.cfg)

    @cached_property
    def _received(self):
        return rec.received_moves(self.received_headers, self.x.live("rcv2"), self.matched_pickings,
                                  self.variant_ids, self.cfg.received_move_base, self.cfg)

    @cached_property
    def received_moves(self) -> DataFrame:
        return self._received[0]

    @cached_property
    def received_rejects(self) -> DataFrame:
        return self._received[1]

    @cached_property
    def stock_quants(self) -> DataFrame:
        return rec.stock_quants(self.received_headers, self.x.live("rcv2"), self.variant_ids, self.cfg)
