"""Generic DataFrame transformations, independent of the permit, price and payment domains."""
