"""Writers: the versioned table store, batch merges and exports."""
