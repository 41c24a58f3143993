"""keepsake.jobs"""
