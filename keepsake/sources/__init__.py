"""keepsake.sources"""
