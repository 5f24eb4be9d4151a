"""Trip, repair and route network analytics that cannot be computed at the star schema's grain."""
