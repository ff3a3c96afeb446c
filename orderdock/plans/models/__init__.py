"""Models trained on staged orders: repeat purchases, cancellations, segments and volume."""
