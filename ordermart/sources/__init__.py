"""Sources: delivered snapshot files and the loader's attempt log."""
