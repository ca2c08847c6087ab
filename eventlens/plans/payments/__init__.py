"""Payment analytics: reconciliation of the order log against receipts."""
