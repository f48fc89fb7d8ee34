"""Detection and removal of duplicate lines and near-duplicate documents."""
