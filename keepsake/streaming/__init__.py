"""keepsake.streaming"""
