"""Order analytics: payment status and timeout detection."""
