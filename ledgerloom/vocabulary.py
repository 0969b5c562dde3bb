"""Enum values and constants used in ledger records."""

# Allowed values for the type, status and version columns.
TRANSACTION_TYPES = ("script", "create", "mint", "upgrade", "upload", "blob")
TRANSACTION_STATUSES = (
    "success",
    "failed",
    "submitted",
    "squeezed_out",
    "pre_confirmation_success",
    "pre_confirmation_failed",
)
INPUT_TYPES = ("contract", "coin", "message")
OUTPUT_TYPES = ("coin", "contract", "change", "variable", "contract_created")
RECEIPT_TYPES = (
    "call",
    "return",
    "return_data",
    "panic",
    "revert",
    "log",
    "log_data",
    "transfer",
    "transfer_out",
    "script_result",
    "message_out",
    "mint",
    "burn",
)
MESSAGE_TYPES = ("imported", "consumed")
POLICY_TYPES = ("tip", "maturity", "witness_limit", "max_fee")
UTXO_TYPES = (
    "input_contract",
    "input_coin",
    "output_coin",
    "output_change",
    "output_variable",
)
UTXO_STATUSES = ("unspent", "spent")
BLOCK_VERSIONS = ("V1",)
# Maps each consensus type in the history tables to its tag in block events and the lake.
CONSENSUS_TYPES = {"genesis": "Genesis", "poa_consensus": "PoAConsensus"}

# Terminal statuses, which later updates cannot change.
FINAL_STATUSES = ("success", "failed")
# Outputs that create a spendable coin.
COIN_OUTPUT_TYPES = ("coin", "change", "variable")
# Receipts that transfer an asset out of the executing contract, emit an event, or signal a script failure.
TRANSFER_RECEIPT_TYPES = ("call", "transfer", "transfer_out")
LOG_RECEIPT_TYPES = ("log", "log_data")
FAILURE_RECEIPT_TYPES = ("panic", "revert")

# Numeric script result codes. A generic failure carries its own code.
SCRIPT_RESULT_CODES = {"Success": 0, "Revert": 1, "Panic": 2}

# Byte lengths of IDs (including addresses and roots), UTXO IDs and signatures.
ID_BYTES = 32
UTXO_ID_BYTES = 34
SIGNATURE_BYTES = 64

# The asset in which fees are paid and bridge messages are denominated.
BASE_ASSET = b"\xba" * ID_BYTES
BASE_ASSET_HEX = "0x" + BASE_ASSET.hex()
# Sentinel ID for a script's own call frame or an unused output.
ZERO_ID_HEX = "0x" + "00" * ID_BYTES

# Block heights are unsigned 32-bit integers.
MAX_HEIGHT = 2**32 - 1
