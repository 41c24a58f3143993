"""keepsake.functions"""
