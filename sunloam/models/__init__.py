"""MLlib jobs for crop scores, feature importance, climate zones and climate analogues."""
