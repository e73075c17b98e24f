"""Nearest-neighbour joins that use spatial partitioning to prune regions that cannot contain a row's neighbours."""
