"""keepsake.operators"""
