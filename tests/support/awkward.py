"""Generate a synthetic ledger with a high rate of edge cases.

The data includes nulls in every nullable column, duplicates, boundary values, deliberately malformed strings,
orphan rows and spend cycles. It is skewed so that one address and one contract account for a third of the rows,
and its heights and timestamps span multiple buckets.
"""

from __future__ import annotations

import random

from ledgerloom import vocabulary
from ledgerloom.lookups.index import INDEXED_FIELDS
from ledgerloom.monitoring import panels
from ledgerloom.sources.history import PLACES
from tests.support.payloads import (
    VALID_RECORDS,
    VALID_RECEIPTS,
    generate_edge_case_payloads,
)
from tests.support.rows import (
    BASE_ASSET,
    START_EPOCH_SECONDS,
    ZERO_ID,
    timestamp_at,
    block,
    raw_id,
    sample,
    text_id,
)

# The feed crosses both a bucket boundary and a store segment boundary.
FEED_HEIGHTS = [
    height for height in range(2**17 - 12, 2**17 + 30) if height != 2**17 + 20
]

_INPUT_FIELDS = {
    "contract": "utxo_id tx_pointer contract_id balance_root state_root",
    "coin_signed": "utxo_id tx_pointer owner asset_id amount witness_index",
    "coin_predicate": "utxo_id tx_pointer owner asset_id amount predicate predicate_data predicate_gas_used",
    "message_coin_signed": "sender recipient nonce amount witness_index",
    "message_coin_predicate": "sender recipient nonce amount predicate predicate_data predicate_gas_used",
    "message_data_signed": "sender recipient nonce amount data witness_index",
    "message_data_predicate": "sender recipient nonce amount data predicate predicate_data predicate_gas_used",
}
_OUTPUT_FIELDS = {
    **dict.fromkeys(("coin", "change", "variable"), "to_id asset_id amount"),
    "contract": "input_index balance_root state_root",
    "contract_created": "contract_id state_root",
}
_RECEIPT_FIELDS = {
    "call": "id to_id amount asset_id gas param1 param2 pc instr_start",
    **dict.fromkeys(
        ("transfer", "transfer_out"), "id to_id amount asset_id pc instr_start"
    ),
    "return": "id val pc instr_start",
    "return_data": "id ptr len digest data pc instr_start",
    "log": "id ra rb rc rd pc instr_start",
    "log_data": "id ra rb ptr len digest data pc instr_start",
    "panic": "id reason instruction contract_id pc instr_start",
    "revert": "id ra pc instr_start",
    **dict.fromkeys(("mint", "burn"), "contract_id sub_id val pc instr_start"),
    "message_out": "sender recipient amount nonce len digest data",
    "script_result": "gas_used",
}
_TRANSACTION_FIELDS = {
    "script": "script script_data receipts_root script_gas_limit",
    "create": "salt storage_slots bytecode_witness_index",
    "blob": "blob_id",
    "upload": "bytecode_root bytecode_witness_index subsection_index subsections_number proof_set",
    "upgrade": "upgrade_purpose",
    "mint": "mint_amount mint_gas_price mint_asset_id tx_pointer input_contract output_contract",
}
_PURPOSE_FIELDS = {
    "ConsensusParameters": "witness_index checksum",
    "StateTransition": "root",
}
_STRUCT_FIELDS = {
    "input_contract": _INPUT_FIELDS["contract"],
    "output_contract": _OUTPUT_FIELDS["contract"],
    "tx_pointer": "block_height tx_index",
    "policies": "tip maturity witness_limit max_fee",
}
_UNSIGNED_FIELDS = set(
    """amount predicate_gas_used gas param1 param2 pc instr_start val ptr len ra rb rc rd gas_used script_gas_limit
    mint_amount mint_gas_price tip maturity witness_limit max_fee da_height""".split()
)
_VARIABLE_BINARY_FIELDS = {
    "data",
    "predicate",
    "predicate_data",
    "script",
    "script_data",
    "raw_payload",
}


class _RandomGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def unsigned(self):
        return self.pick(
            0, 1, self.randrange(1000), 2**32 + 5, 2**63 - 1, 2**63, 2**64 - 1
        )

    def stored_number(self):
        return self.maybe(
            self.pick(0, 1, 7, self.randrange(1000), 2**63 - 1, -(2**63), -1)
        )

    def busy(self, kind):
        return raw_id(kind, 0 if self.random() < 0.33 else self.randrange(16))

    def stored_id(self, kind):
        valid_id = "0x" + self.busy(kind).hex()
        edge_case_ids = (
            valid_id[:-2],
            valid_id.upper(),
            "0x" + valid_id[2:].upper(),
            valid_id[2:],
            "",
            "0x" + "é" * 64,
            ZERO_ID,
        )
        return self.maybe(
            self.choice(edge_case_ids) if self.random() < 0.1 else valid_id
        )

    def name(self, names):
        name = self.choice(list(names))
        spellings = (
            name.upper(),
            name.title().replace("_", ""),
            f" {name}- ",
            "",
            "voucher",
        )
        return self.choice(spellings) if self.random() < 0.08 else name

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 4) + rows[:1] * 20
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the input rows, keyed by table name."""
    dice = _RandomGenerator(seed)
    history = _random_history(dice)
    source_tables = {
        **{f"hist_{name}": rows for name, rows in history.items()},
        "block_feed": [_random_feed_block(dice, height) for height in FEED_HEIGHTS],
        "status_updates": _random_status_updates(dice),
        "metric_samples": _random_metric_samples(dice),
        "json_records": _random_json_records(VALID_RECORDS),
    }
    return {
        **{name: dice.with_copies(rows) for name, rows in source_tables.items()},
        "lookup_requests": _random_requests(dice, history),
        "lake_objects": _random_lake_objects(dice),
        "json_receipts": dice.with_copies(_random_json_records(VALID_RECEIPTS)),
    }


def _random_json_records(valid_records):
    return [
        {
            "record_id": record_id,
            "entity": entity,
            "payload": payload,
            "source_file": "a.json",
            "landed_at": timestamp_at(0.9),
        }
        for record_id, (entity, payload) in enumerate(
            generate_edge_case_payloads(valid_records)
        )
    ]


def _random_feed_value(dice, name):
    if name in _STRUCT_FIELDS:
        return _random_feed_struct(dice, _STRUCT_FIELDS[name])
    if name in _UNSIGNED_FIELDS:
        return dice.unsigned()
    if name in _VARIABLE_BINARY_FIELDS:
        return dice.randbytes(dice.pick(0, 3, 40, 900))
    if name.endswith(("_index", "_number", "_height")) or name == "reason":
        return dice.randrange(4)
    field_generators = {
        "utxo_id": lambda: {
            "tx_id": raw_id("tx", dice.randrange(150)),
            "output_index": dice.pick(0, 1, 65535),
        },
        "instruction": lambda: dice.pick(0, 2**31 - 1, 2**31, 2**32 - 1),
        "inputs": lambda: dice.some(
            lambda: _random_feed_variant(dice, _INPUT_FIELDS), 6
        ),
        "outputs": lambda: dice.some(
            lambda: _random_feed_variant(dice, _OUTPUT_FIELDS), 6
        ),
        "witnesses": lambda: dice.some(lambda: _random_feed_value(dice, "data"), 3),
        "proof_set": lambda: dice.some(lambda: dice.busy("proof"), 3),
        "storage_slots": lambda: dice.some(
            lambda: {"slot_key": dice.busy("key"), "slot_value": raw_id(1)}, 3
        ),
        "upgrade_purpose": lambda: _random_feed_variant(dice, _PURPOSE_FIELDS),
        "nonce": lambda: raw_id("nonce", dice.randrange(60)),
    }
    return (
        field_generators[name]() if name in field_generators else dice.busy("address")
    )


def _random_feed_struct(dice, field_names):
    nullable_fields = {"data", *_STRUCT_FIELDS["policies"].split()}
    return {
        name: dice.maybe(
            _random_feed_value(dice, name), 0.3 * (name in nullable_fields)
        )
        for name in field_names.split()
    }


def _random_feed_variant(dice, variants):
    kind = dice.choice(list(variants))
    return {"type": kind, **_random_feed_struct(dice, variants[kind])}


def _random_feed_block(dice, height):
    def make_transaction():
        variant = _random_feed_variant(dice, _TRANSACTION_FIELDS)
        common_fields = (
            "raw_payload"
            if variant["type"] == "mint"
            else "raw_payload inputs outputs witnesses policies"
        )
        return variant | _random_feed_struct(dice, common_fields)

    def make_receipt():
        receipt = _random_feed_variant(dice, _RECEIPT_FIELDS)
        if receipt["type"] == "script_result":
            receipt["result"] = dice.pick(
                "Success", "Revert", "Panic", "GenericFailure"
            )
            receipt["failure_code"] = (
                dice.unsigned() if receipt["result"] == "GenericFailure" else None
            )
        return receipt

    def make_event():
        kind = dice.pick("message_imported", "message_consumed", "coin_created")
        fields = (
            ""
            if kind == "coin_created"
            else "sender recipient nonce data amount da_height"
        )
        return {"kind": kind, **_random_feed_struct(dice, fields)}

    height_offset = height - FEED_HEIGHTS[0]
    # One whole batch has no transactions.
    transactions = (
        []
        if 5 <= height_offset < 10
        else dice.some(make_transaction, 30 if height_offset == 15 else 4)
    )
    statuses = [
        {
            "id": raw_id("tx", height, index),
            "result": dice.pick("Success", "Failed"),
            "receipts": dice.some(make_receipt, 6),
        }
        for index in range(len(transactions) + dice.pick(0, 0, 0, 1, -1))
    ]
    seconds = 400_000 + height_offset * 1500
    feed_block = block(
        height,
        transactions,
        seconds=seconds,
        statuses=statuses,
        events=dice.some(make_event, 4),
    )
    feed_block["header"]["transactions_count"] = len(transactions) + dice.pick(0, 0, 1)
    feed_block["received_at"] = timestamp_at(
        dice.pick(seconds + 0.0015, seconds - 0.0004, seconds + 50_000, 432_000)
    )
    if height_offset == 3:
        feed_block["producer"] = feed_block["producer"][:31]
        root_fields = "chain_config_hash coins_root contracts_root messages_root transactions_root"
        feed_block["consensus"] = _random_feed_variant(dice, {"Genesis": root_fields})
    return feed_block


def _random_history(dice):
    tables = {name: [] for name in PLACES}
    start_heights = (0, 16_380, 50_000, FEED_HEIGHTS[0] - 604, FEED_HEIGHTS[0] - 8)
    heights = [start + offset for start in start_heights for offset in range(8)]
    child_specs = (
        ("inputs", _random_history_input, 6),
        ("outputs", _random_history_output, 6),
        ("receipts", _random_history_receipt, 20),
    )
    tx_counter = iter(range(10**6))
    for block_index, height in enumerate(heights):
        seconds = (
            block_index // 8 * 80_000
            + block_index % 8 * 1200
            + dice.pick(0, 0, 0.75, -1200)
        )
        block_fields = {
            "block_height": height,
            "block_time": timestamp_at(seconds),
            "created_at": timestamp_at(
                seconds + dice.pick(-0.0005, 0.25, 1, 30, 86_400)
            ),
        }
        rows_by_table = {
            "blocks": [_random_history_block(dice)],
            "messages": dice.some(lambda: _random_history_message(dice), 4),
        }
        for index, row in enumerate(rows_by_table["messages"]):
            row["message_index"] = index
        for _ in range(dice.randrange(8)):
            parent_keys = {
                "tx_id": text_id("tx", next(tx_counter)),
                "tx_index": dice.randrange(12),
            }
            rows_by_table.setdefault("transactions", []).append(
                parent_keys | _random_history_transaction(dice)
            )
            for table, factory, max_count in child_specs:
                children = enumerate(dice.some(lambda: factory(dice), max_count))
                rows_by_table.setdefault(table, []).extend(
                    parent_keys | row | {PLACES[table][-1]: index}
                    for index, row in children
                )
        for table, rows in rows_by_table.items():
            tables[table] += [
                block_fields | row for row in rows if dice.random() > 0.06
            ]
    for row in tables["receipts"][::97]:
        row["block_time"] = timestamp_at(-90_000)
    return tables


def _random_history_block(dice):
    root_fields = (
        "header_application_hash",
        "header_prev_root",
        "header_transactions_root",
    )
    return {
        "version": dice.maybe(dice.pick("V1", "v1")),
        "producer_address": dice.maybe(text_id("producer", dice.randrange(2))),
        **{name: dice.stored_id("root") for name in root_fields},
        "header_transactions_count": dice.maybe(dice.randrange(5)),
        "header_message_receipt_count": dice.maybe(dice.randrange(2)),
        "consensus_type": dice.name(vocabulary.CONSENSUS_TYPES),
        "consensus_signature": dice.pick(None, "0x" + "ab" * 64, "AB" * 64, "0xab"),
    }


def _random_history_transaction(dice):
    row = {
        "type": dice.name(("script", "upload", *vocabulary.TRANSACTION_TYPES)),
        "status": dice.maybe(
            dice.name(("success",) * 8 + ("failed", *vocabulary.TRANSACTION_STATUSES))
        ),
        **{
            name: dice.maybe("0x" + "ab" * dice.randrange(3))
            for name in ("script", "script_data")
        },
        **{
            name: dice.stored_number()
            for name in ("script_gas_limit", "mint_amount", "tip", "max_fee")
        },
        "bytecode_root": dice.maybe(text_id("bytecode", dice.randrange(5))),
        "subsection_index": dice.maybe(dice.pick(0, 0, 1, 1, 2, -1, 2**31 - 1)),
        "subsections_number": dice.maybe(dice.pick(0, 1, 2, 2, 3)),
        **{
            name: dice.maybe(dice.randrange(4))
            for name in ("witnesses_count", "inputs_count", "outputs_count")
        },
    }
    return row | {"blob_id": row["bytecode_root"] if row["type"] == "blob" else None}


def _random_history_coin(dice, owner_column):
    asset_id = dice.maybe(dice.pick(BASE_ASSET, BASE_ASSET, text_id("asset")))
    return {
        "amount": dice.stored_number(),
        "asset_id": asset_id,
        owner_column: dice.stored_id("address"),
    }


def _random_history_input(dice):
    kind = dice.name(("coin", "coin", *vocabulary.INPUT_TYPES))
    utxo_fields = {
        "utxo_id": dice.maybe(
            text_id("tx", dice.randrange(150)) + f"{dice.randrange(3):04x}"
        )
    }
    if kind == "contract":
        return {"type": kind, "contract_id": dice.stored_id("contract"), **utxo_fields}
    common_fields = {
        "type": kind,
        "predicate": dice.pick(None, "", "0x", "0x", "0x01", "0x0203"),
    }
    if kind == "message":
        address_fields = {
            name: dice.stored_id("address")
            for name in ("sender_address", "recipient_address")
        }
        return {**common_fields, **address_fields, "amount": dice.stored_number()}
    return {**common_fields, **utxo_fields, **_random_history_coin(dice, "owner_id")}


def _random_history_output(dice):
    kind = dice.name(vocabulary.OUTPUT_TYPES)
    state_fields = {"state_root": dice.pick(dice.stored_id("root"), 'a "quoted"\nline')}
    if kind == "contract":
        return {"type": kind, "input_index": dice.maybe(1), **state_fields}
    if kind == "contract_created":
        return {"type": kind, "contract_id": dice.stored_id("contract"), **state_fields}
    return {"type": kind, **_random_history_coin(dice, "to_address")}


def _random_history_receipt(dice):
    results = (
        "success",
        "revert",
        "panic",
        "Success",
        "generic_failure(7)",
        f"generic_failure({2**64 - 1})",
    )
    return {
        "type": dice.name(
            ("call",) * 6 + ("return", "script_result", *vocabulary.RECEIPT_TYPES)
        ),
        **{
            name: dice.stored_id("contract")
            for name in ("contract_id", "from_contract_id", "to_contract_id")
        },
        **{
            name: dice.maybe(dice.stored_id("address"), 0.7)
            for name in ("sender_address", "recipient_address")
        },
        **_random_history_coin(dice, "to_address"),
        **{name: dice.stored_number() for name in ("val", "ra", "rb", "gas_used")},
        "sub_id": dice.maybe(ZERO_ID),
        "panic_reason": dice.maybe(dice.randrange(3)),
        "result": dice.maybe(dice.choice(results)),
        "data": dice.maybe(
            "0x" + "é" * (30_000 if dice.random() < 0.003 else dice.randrange(40)), 0.5
        ),
    }


def _random_history_message(dice):
    return {
        "type": dice.name(vocabulary.MESSAGE_TYPES),
        **{name: dice.stored_id("address") for name in ("sender", "recipient")},
        "nonce": dice.maybe(text_id("nonce", dice.randrange(60))),
        "amount": dice.stored_number(),
        "data": dice.maybe(""),
    }


def _random_status_updates(dice):
    status_texts = (
        "Submitted",
        " Submitted ",
        "Success",
        "FAILURE",
        "squeezed-out",
        "PreconfirmationFailure",
    )
    status_texts += ("", "None", None)
    return [
        {
            "update_id": update_id,
            "tx_id": text_id(
                "tx", dice.pick(0, dice.randrange(170), dice.randrange(170))
            ),
            "origin": "node",
            "status_text": dice.choice(status_texts),
            "status_time": timestamp_at(dice.randrange(6) + dice.pick(0, 0.0009)),
            "received_at": timestamp_at(10),
        }
        for update_id in range(400)
    ]


def _random_requests(dice, history):
    def make_paginated_request():
        entity = dice.choice(list(INDEXED_FIELDS))
        field = dice.choice(INDEXED_FIELDS[entity])
        row = dice.choice(history[entity])
        cursor = "-".join(str(row[name]) for name in PLACES[entity])
        malformed_cursor = dice.pick(
            "",
            "7",
            f"{cursor}-1",
            f"{cursor}\n",
            f" {cursor}",
            "9" * 19 + "-0",
            "1-1",
            "latest",
        )
        return {
            "entity": entity,
            "field_name": dice.pick(*[field] * 10, "colour", None),
            "field_value": dice.pick(*[row.get(field)] * 10, "unknown"),
            "after_cursor": dice.pick(
                None, None, cursor, cursor, f"00{cursor}", malformed_cursor
            ),
            "page_size": dice.pick(None, 0, -1, 1, 3, 100, 2**31 - 1),
        }

    def make_timestamp_request():
        epoch_seconds = int(
            dice.choice(history["blocks"])["block_time"].timestamp()
        ) - dice.pick(0, 1, 3600)
        boundary_values = (
            -2_208_988_801,
            -2_208_988_800,
            7_289_654_399,
            7_289_654_400,
            10**25,
        )
        value = dice.pick(
            epoch_seconds,
            epoch_seconds,
            f"+{epoch_seconds}",
            f"{epoch_seconds}.5",
            f"{epoch_seconds}\n",
            "",
            dice.choice(boundary_values),
        )
        query_strings = (
            f"timestamp={value}",
            f"timestamp={START_EPOCH_SECONDS}&timestamp={value}&pretty",
            f"max_timestamp={value}",
            None,
        )
        return {
            "entity": "blocks",
            "query_string": dice.choices(query_strings, [4, 4, 1, 1])[0],
        }

    roles = ("ADMIN", "ADMIN", "AMM", "BUILDER", "BUILDER", "WEB_CLIENT")
    return [
        {
            "request_id": request_id,
            "api_role": dice.choice(roles),
            "requested_at": timestamp_at(172_800 + 1200 * dice.randrange(99)),
        }
        | (make_paginated_request() if request_id % 5 else make_timestamp_request())
        for request_id in range(400)
    ]


def _random_metric_samples(dice):
    series = [
        ("up", ""),
        ("node_load1", ""),
        ("ws_streamer_metrics_total_subscriptions", ""),
    ]
    series += [
        (panels.USER_SUBSCRIPTIONS_METRIC, labels)
        for labels in ("", 'user_name="Zoë, b"', 'user_name="zoë, b"')
    ]
    subject_labels = (
        'error="x"',
        'error="x",subject="a"',
        'error=",subject=",other_subject="b"',
    )
    series += [
        (metric, labels)
        for metric in (panels.PUBLISHED_METRIC, panels.ERROR_METRIC)
        for labels in subject_labels
    ]
    series += [
        (f"{panel}_{suffix}", "")
        for panel in panels.AVERAGE_PANELS
        for suffix in ("sum", "count")
    ]
    bucket_labels = [
        f'action_type="store",le="{bound}"' for bound in ("0", "2.5", "10", "+Inf")
    ]
    series += [
        (panels.DURATION_BUCKET_METRIC, labels)
        for labels in (*bucket_labels, 'le="5"', 'action_type="store"')
    ]

    samples = []
    for metric, labels in series:
        for instance, end_seconds in (("a", 7600), ("retired", 4000)):
            seconds, value = 0, 0.0
            while (
                seconds := seconds
                + dice.choices([15, 30, 60, 300, 301], [20, 20, 10, 1, 1])[0]
            ) < end_seconds:
                if metric in ("up", "node_load1"):
                    value = value if dice.random() < 0.8 else dice.pick(0.0, 0.5, 1.0)
                else:
                    value = 0.0 if dice.random() < 0.05 else value + dice.randrange(4)
                scraped_value = dice.choices([value, None, float("nan")], [20, 1, 1])[0]
                samples.append(
                    sample(
                        metric,
                        seconds + dice.pick(0, 0, 0, 0.000001),
                        scraped_value,
                        labels,
                        instance,
                    )
                )
    return samples


def _random_lake_objects(dice):
    objects = {}
    marker_bodies = (
        "29999",
        "+29999",
        "0",
        "29999\n",
        "",
        None,
        str(2**32),
        "-1",
        "9999",
        "0" * 50 + "29999",
    )
    for index, body in enumerate((*marker_bodies, "no marker")):
        prefix = f"{'v1' if index < 4 else f'copy {index}'}/{('devnet', 'mainnet', 'testnet', 'local')[index % 4]}"
        if index < len(marker_bodies):
            objects[f"{prefix}/metadata/latest_block_height.txt"] = (5, body)
        for table in ("blocks", "transactions", "receipts")[: 2 if index == 2 else 3]:
            aligned_ranges = [
                (start, start + 9999) for start in range(0, 30_000, 10_000)
            ]
            extra_starts = dice.some(
                lambda: dice.randrange(40) * 5000, 0 if index == 1 else 8
            )
            for start, end in aligned_ranges + [
                (start, start + dice.pick(-1, 0, 4999, 40_000))
                for start in extra_starts
            ]:
                size = 9 if (start, end) in aligned_ranges else dice.pick(0, 9, 9, 9)
                objects[f"{prefix}/{table}/{start:010d}-{end:010d}.avro"] = (size, None)
    filename = "0000000001-0000000002.avro"
    invalid_keys = [
        f"{folder}/blocks/{filename}"
        for folder in ("v1/Devnet", "/devnet", "a/b/devnet")
    ]
    invalid_keys += [
        f"v1/devnet/blocks/{filename}\n",
        "v1/devnet/blocks/1-2.avro",
        "",
        "v1",
    ]
    objects.update(dict.fromkeys(invalid_keys, (9, None)))
    objects["bare/local/metadata/latest_block_height.txt"] = (1, "7")
    return [
        {
            "object_key": key,
            "size_bytes": size,
            "modified_at": timestamp_at(0),
            "body": body,
        }
        for key, (size, body) in objects.items()
    ]
