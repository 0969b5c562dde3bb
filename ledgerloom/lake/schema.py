"""Schemas for the three lake tables.

Bytes are stored as binary, timestamps as Unix seconds, and unsigned integers keep their bit pattern. The
index columns `txIndex` and `receiptIndex` come last so that readers whose schema lacks them can skip them.
"""

from __future__ import annotations

from typing import NamedTuple

_TX_POINTER_TYPE = "STRUCT<blockHeight BIGINT, txIndex INT>"
_CONTRACT_INPUT_TYPE = f"""STRUCT<
    balanceRoot BINARY, contractId BINARY, stateRoot BINARY, txPointer {_TX_POINTER_TYPE}, utxoId STRING>"""
_COIN_INPUT_TYPE = f"""STRUCT<
    amount BIGINT, assetId BINARY, owner BINARY, predicate BINARY, predicateData BINARY,
    predicateGasUsed BIGINT, txPointer {_TX_POINTER_TYPE}, utxoId STRING, witnessIndex BIGINT>"""
_MESSAGE_INPUT_TYPE = """STRUCT<
    amount BIGINT, data BINARY, nonce BINARY, predicate BINARY, predicateLength BIGINT, predicateData BINARY,
    predicateGasUsed BIGINT, predicateDataLength BIGINT, recipient BINARY, sender BINARY,
    witnessIndex BIGINT>"""
_COIN_OUTPUT_TYPE = "STRUCT<amount BIGINT, assetId BINARY, `to` BINARY>"
_CONTRACT_OUTPUT_TYPE = (
    "STRUCT<balanceRoot BINARY, inputIndex BIGINT, stateRoot BINARY>"
)

_BLOCKS_SCHEMA = """
    height BIGINT, `time` BIGINT, transactionsCount BIGINT, transactionsRoot BINARY, applicationHash BINARY,
    consensusParametersVersion BIGINT, daHeight BIGINT, eventInboxRoot BINARY, id BINARY,
    messageOutboxRoot BINARY, messageReceiptCount BIGINT, prevRoot BINARY,
    stateTransitionBytecodeVersion BIGINT, version STRING, consensusType STRING,
    poaConsensusDataSignature BINARY, producer BINARY"""

_TRANSACTIONS_SCHEMA = f"""
    blockHeight BIGINT, blockTime BIGINT, blockId BINARY, blockVersion STRING, blockProducer BINARY,
    status STRING, id BINARY, type STRING, txPointer {_TX_POINTER_TYPE}, bytecodeRoot BINARY,
    bytecodeWitnessIndex BIGINT, blobId BINARY, maturity BIGINT, mintAmount BIGINT, mintAssetId BINARY,
    mintGasPrice BIGINT, receiptsRoot BINARY, salt BINARY, scriptGasLimit BIGINT, subsectionIndex BIGINT,
    subsectionsNumber BIGINT, inputAssetIds ARRAY<BINARY>, proofSet ARRAY<BINARY>,
    inputContract {_CONTRACT_INPUT_TYPE}, outputContract {_CONTRACT_OUTPUT_TYPE},
    policies STRUCT<maturity BIGINT, maxFee BIGINT, tip BIGINT, witnessLimit BIGINT>, rawPayload BINARY,
    script BINARY, scriptData BINARY, storageSlots ARRAY<STRUCT<key BINARY, value BINARY>>,
    upgradePurpose STRUCT<purposeType STRING, witnessIndex BIGINT, checksum BINARY, root BINARY>,
    witnesses ARRAY<BINARY>, scriptLength BIGINT, scriptDataLength BIGINT, storageSlotsCount BIGINT,
    proofSetCount BIGINT, witnessesCount BIGINT, inputsCount BIGINT, outputsCount BIGINT, isCreate BOOLEAN,
    isMint BOOLEAN, isScript BOOLEAN, isUpgrade BOOLEAN, isUpload BOOLEAN, isBlob BOOLEAN,
    inputContracts ARRAY<BINARY>,
    inputs STRUCT<
        contractInputs ARRAY<{_CONTRACT_INPUT_TYPE}>, coinInputs ARRAY<{_COIN_INPUT_TYPE}>,
        messageInputs ARRAY<{_MESSAGE_INPUT_TYPE}>, inputTypes ARRAY<STRING>>,
    outputs STRUCT<
        coinOutputs ARRAY<{_COIN_OUTPUT_TYPE}>, contractOutputs ARRAY<{_CONTRACT_OUTPUT_TYPE}>,
        changeOutputs ARRAY<{_COIN_OUTPUT_TYPE}>, variableOutputs ARRAY<{_COIN_OUTPUT_TYPE}>,
        contractCreatedOutputs ARRAY<STRUCT<contractId BINARY, stateRoot BINARY>>, outputTypes ARRAY<STRING>>,
    txIndex INT"""

_RECEIPTS_SCHEMA = """
    blockTime BIGINT, blockHeight BIGINT, blockVersion STRING, blockProducer BINARY, transactionId BINARY,
    amount BIGINT, assetId BINARY, contractId BINARY, data STRING, digest BINARY, gas BIGINT, gasUsed BIGINT,
    id STRING, `is` BIGINT, len BIGINT, nonce BINARY, param1 BIGINT, param2 BIGINT, ptr BIGINT, ra BIGINT,
    rb BIGINT, rc BIGINT, rd BIGINT, reasonReason INT, reasonInstruction BIGINT, receiptType STRING,
    recipient BINARY, result BIGINT, sender BINARY, subId BINARY, `to` BINARY, toAddress STRING, val BIGINT,
    txIndex INT, receiptIndex INT"""


class LakeTable(NamedTuple):
    """A lake table definition: its schema, file sort columns and block timestamp column."""

    schema: str
    order: tuple[str, ...]
    time: str

    @property
    def height(self) -> str:
        """Name of the block height column."""
        return self.order[0]


# Listed in the order in which a batch's tables are published.
TABLES = {
    "blocks": LakeTable(_BLOCKS_SCHEMA, ("height",), "time"),
    "transactions": LakeTable(
        _TRANSACTIONS_SCHEMA, ("blockHeight", "txIndex"), "blockTime"
    ),
    "receipts": LakeTable(
        _RECEIPTS_SCHEMA, ("blockHeight", "txIndex", "receiptIndex"), "blockTime"
    ),
}

# Map each input and output type to its array field in a transaction row.
INPUT_LIST_FIELDS = {
    "contract": "contractInputs",
    "coin": "coinInputs",
    "message": "messageInputs",
}
OUTPUT_LIST_FIELDS = {
    "coin": "coinOutputs",
    "contract": "contractOutputs",
    "change": "changeOutputs",
    "variable": "variableOutputs",
    "contract_created": "contractCreatedOutputs",
}
